-- Views, leads and MQL stages of top lead assets with at least two leads or any MQL.
WITH {{shared_leads}}, {{shared_tracker}},
assets AS (
  SELECT brand, coalesce(nullif(substr(regexp_replace(coalesce(description, ''),
           '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g'), 1, 60), ''), '(blank)') AS asset
  FROM leads WHERE segment = 'Genuine'
),
ranked AS (
  SELECT brand, asset, count(*) AS leads,
         row_number() OVER (PARTITION BY brand ORDER BY count(*) DESC, asset) AS rank
  FROM assets GROUP BY brand, asset
),
typed AS (
  SELECT *, CASE WHEN contains(lower(asset), 'webinar') THEN 'Webinar'
                 WHEN contains(lower(asset), 'contact') THEN 'Contact Us'
                 WHEN contains(lower(asset), 'white paper') OR contains(lower(asset), 'whitepaper') THEN 'White Paper'
                 WHEN contains(lower(asset), 'e-book') OR contains(lower(asset), 'ebook')
                      OR contains(lower(asset), 'playbook') OR contains(lower(asset), 'guide') THEN 'eBook'
                 WHEN contains(lower(asset), 'report') THEN 'Report'
                 WHEN contains(lower(asset), 'case study') THEN 'Case Study'
                 WHEN contains(lower(asset), 'panel') THEN 'Panel Talk'
                 WHEN contains(lower(asset), 'newsletter') OR contains(lower(asset), 'subscribe') THEN 'Newsletter'
                 ELSE 'Other' END AS asset_type
  FROM ranked WHERE rank <= 12
),
matched AS (SELECT brand, count(*) FILTER (WHERE matched_lead) AS matched FROM mqls GROUP BY brand),
top AS (
  SELECT t.brand, t.asset, t.leads::BIGINT AS leads,
         (CASE WHEN t.asset_type = 'Contact Us' THEN coalesce(m.matched, 0) ELSE 0 END)::BIGINT AS mqls
  FROM typed t LEFT JOIN matched m ON m.brand = t.brand
),
stages AS (
  SELECT brand, asset, 1 AS stage_no, 'views' AS stage, NULL::BIGINT AS value, NULL::DOUBLE AS rate
  FROM top WHERE leads >= 2 OR mqls > 0
  UNION ALL
  SELECT brand, asset, 2, 'leads', leads, 0.0 FROM top WHERE leads >= 2 OR mqls > 0
  UNION ALL
  SELECT brand, asset, 3, 'mqls', mqls, coalesce(mqls::DOUBLE / nullif(leads, 0), 0.0)
  FROM top WHERE leads >= 2 OR mqls > 0
)
SELECT brand, asset, stage_no::INTEGER AS stage_no, stage, value, rate FROM stages
