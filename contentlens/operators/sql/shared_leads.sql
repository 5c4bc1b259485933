-- Shared common table expressions: form-notification mail of inbound brands parsed into
-- leads (as of 2026-07-01 00:00 UTC, 180 days back), and each lead's asset type.
mail AS (
  SELECT m.brand, m.id, b.domain AS brand_domain, m.internalDate::BIGINT AS internal_ms,
         list_filter(m.payload.headers, lambda h: lower(h.name) = 'subject')[1].value AS subject,
         list_filter(m.payload.headers, lambda h: lower(h.name) = 'from')[1].value AS sender,
         list_filter(m.payload.headers, lambda h: lower(h.name) = 'date')[1].value AS date_header
  FROM form_messages m JOIN brands b ON b.brand = m.brand AND b.inbound
  WHERE m.internalDate::BIGINT >= epoch_ms(TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 180 DAY)
),
form_mail AS (
  SELECT DISTINCT ON (brand, id) *,
         regexp_replace(regexp_replace(subject, '^(?i:New Form Entry:)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*', ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS body
  FROM mail
  WHERE contains(lower(subject), 'new form entry') AND contains(lower(sender), 'forms@notify.')
  ORDER BY brand, id
),
split AS (
  SELECT *,
         CASE WHEN contains(body, ' - ')
              THEN lower(regexp_replace(regexp_extract(body, '(?s)^(.*) - (.*)$', 2), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) END AS tail,
         regexp_replace(regexp_extract(body, '(?s)^(.*) - (.*)$', 1), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS head
  FROM form_mail
),
parsed AS (
  SELECT *, CASE WHEN regexp_matches(tail, '^[^@\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+@[^@\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\.[^@\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$') THEN tail END AS parsed_email
  FROM split
),
zones AS (
  SELECT *,
         regexp_replace(regexp_replace(trim(regexp_replace(regexp_replace(regexp_replace(
           date_header, '\([^)]*\)', ' ', 'g'), '^\s*[A-Za-z]{3}\s*,\s*', ''), '\s+', ' ', 'g')),
           '(?i) (UT|UTC|GMT|Z)$', ' +0000'), '(?i) EST$', ' -0500') AS zoned
  FROM parsed
),
dates AS (
  SELECT *,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           zoned, '(?i) EDT$', ' -0400'), '(?i) CST$', ' -0600'), '(?i) CDT$', ' -0500'), '(?i) MST$', ' -0700'),
           '(?i) MDT$', ' -0600'), '(?i) PST$', ' -0800'), '(?i) PDT$', ' -0700') AS date_text
  FROM zones
),
leads AS (
  SELECT brand, id, coalesce(parsed_email, 'unknown+' || id || '@no-email.local') AS email,
         CASE WHEN parsed_email IS NOT NULL THEN head ELSE body END AS description,
         CASE WHEN parsed_email IS NOT NULL AND split_part(parsed_email, '@', -1) = brand_domain
              THEN 'Internal' ELSE 'Genuine' END AS segment,
         CASE WHEN parsed_email IS NOT NULL THEN split_part(parsed_email, '@', -1) ELSE '' END AS domain,
         coalesce(try_strptime(date_text, '%d %b %Y %H:%M:%S %z'), try_strptime(date_text, '%d %b %Y %H:%M %z'),
                  make_timestamptz(internal_ms * 1000)) AS received_at,
         subject AS raw_subject
  FROM dates
),
typed_leads AS (
  SELECT *, CASE WHEN contains(lower(description), 'webinar') THEN 'Webinar'
                 WHEN contains(lower(description), 'contact') THEN 'Contact Us'
                 WHEN contains(lower(description), 'white paper') OR contains(lower(description), 'whitepaper') THEN 'White Paper'
                 WHEN contains(lower(description), 'e-book') OR contains(lower(description), 'ebook')
                      OR contains(lower(description), 'playbook') OR contains(lower(description), 'guide') THEN 'eBook'
                 WHEN contains(lower(description), 'report') THEN 'Report'
                 WHEN contains(lower(description), 'case study') THEN 'Case Study'
                 WHEN contains(lower(description), 'panel') THEN 'Panel Talk'
                 WHEN contains(lower(description), 'newsletter') OR contains(lower(description), 'subscribe') THEN 'Newsletter'
                 ELSE 'Other' END AS asset_type
  FROM leads
)
