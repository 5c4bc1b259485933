-- Shared common table expressions: the event, search and site facts, the month axis,
-- assistant attribution and the daily and monthly regional measures.
ev AS (
  SELECT brand, event_timestamp,
         strptime(event_date, '%Y%m%d')::DATE AS event_date,
         date_trunc('month', strptime(event_date, '%Y%m%d'))::DATE AS month,
         user_pseudo_id, event_name,
         user_pseudo_id || '_' || CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS session,
         list_filter(event_params, lambda x: x.key = 'session_engaged')[1].value.string_value = '1' AS engaged,
         lower(coalesce(list_filter(event_params, lambda x: x.key = 'source')[1].value.string_value,
                        collected_traffic_source.manual_source, '')) AS source,
         collected_traffic_source.manual_medium AS medium,
         geo.country AS country,
         list_filter(event_params, lambda x: x.key = 'page_location')[1].value.string_value AS page_location,
         list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value AS page_title
  FROM web_events WHERE event_date >= '20260101'
),
fact AS (
  SELECT *,
         regexp_replace(regexp_replace(page_location, '^https?://[^/]+', ''), '[?#].*$', '') AS path,
         CASE WHEN country = 'United States' THEN 'USA'
              WHEN country IN ('United Arab Emirates','Saudi Arabia','Egypt','Qatar','Kuwait',
                   'Bahrain','Oman','Jordan','Lebanon','Iraq','Morocco','Tunisia','Algeria',
                   'Israel','Palestine','Yemen','Libya','Syria') THEN 'MENA'
              WHEN country IN ('United Kingdom','Germany','Netherlands','Ireland','France','Spain',
                   'Italy','Poland','Belgium','Sweden','Switzerland','Denmark','Norway','Austria',
                   'Portugal','Finland','Czechia','Romania','Greece','Hungary','Ukraine','Latvia',
                   'Lithuania','Estonia','Luxembourg','Bulgaria','Croatia','Slovakia','Slovenia',
                   'Serbia','Iceland') THEN 'Europe'
              ELSE 'RoW' END AS region,
         CASE WHEN source LIKE '%chatgpt%' OR source LIKE '%chat.openai%' OR source LIKE '%openai%' THEN 'ChatGPT'
              WHEN source LIKE '%gemini%' OR source LIKE '%bard.google%' THEN 'Gemini'
              WHEN source LIKE '%claude%' THEN 'Claude'
              WHEN source LIKE '%perplexity%' THEN 'Perplexity'
              WHEN source LIKE '%copilot%' OR source LIKE '%bing.com/chat%' OR source LIKE '%bingchat%' THEN 'Copilot'
              END AS assistant
  FROM ev
),
facts AS (
  SELECT *,
         CASE WHEN path = '' OR path = '/' THEN 'Home/Root'
              WHEN regexp_matches(path, '^/services') THEN 'Service Pages'
              WHEN regexp_matches(path, '^/blogs?(/|$)') THEN 'Blogs'
              WHEN regexp_matches(path, '^/webinars?(/|$)') THEN 'Webinars'
              WHEN regexp_matches(path, '^/white-papers?(/|$)') THEN 'White Papers & Reports'
              WHEN regexp_matches(path, '^/podcast') THEN 'Podcasts'
              WHEN regexp_matches(path, '^/(about|company|careers|contact|our-customers|how-we-work|press-kit|leadership|partners|our-team)') THEN 'Other/Corporate'
              ELSE 'Other Content' END AS category
  FROM fact
)
,
search AS (
  SELECT brand, data_date, date_trunc('month', data_date)::DATE AS month, url,
         regexp_replace(regexp_replace(url, '^https?://[^/]+', ''), '[?#].*$', '') AS path,
         query, country,
         CASE WHEN country = 'usa' THEN 'USA'
              WHEN country IN ('are','sau','egy','qat','kwt','bhr','omn','jor','lbn','irq','mar',
                               'tun','dza','isr','pse','yem','lby','syr') THEN 'MENA'
              WHEN country IN ('gbr','deu','nld','irl','fra','esp','ita','pol','bel','swe','che',
                               'dnk','nor','aut','prt','fin','cze','rou','grc','hun','ukr','lva','ltu','est',
                               'lux','bgr','hrv','svk','svn','srb','isl') THEN 'Europe'
              ELSE 'RoW' END AS region,
         impressions, clicks, sum_position
  FROM search_urls WHERE data_date >= DATE '2026-01-01'
),
site AS (
  SELECT brand, data_date, date_trunc('month', data_date)::DATE AS month, country,
         CASE WHEN country = 'usa' THEN 'USA'
              WHEN country IN ('are','sau','egy','qat','kwt','bhr','omn','jor','lbn','irq','mar',
                               'tun','dza','isr','pse','yem','lby','syr') THEN 'MENA'
              WHEN country IN ('gbr','deu','nld','irl','fra','esp','ita','pol','bel','swe','che',
                               'dnk','nor','aut','prt','fin','cze','rou','grc','hun','ukr','lva','ltu','est',
                               'lux','bgr','hrv','svk','svn','srb','isl') THEN 'Europe'
              ELSE 'RoW' END AS region,
         impressions, clicks, sum_top_position
  FROM search_site WHERE data_date >= DATE '2026-01-01'
),
axis AS (SELECT DISTINCT brand, month FROM facts),
regions AS (SELECT unnest(['USA', 'MENA', 'Europe', 'RoW']) AS region),
scopes AS (SELECT unnest(['USA', 'MENA', 'Europe', 'RoW', 'All']) AS scope),
assistants AS (SELECT unnest(['ChatGPT', 'Gemini', 'Claude', 'Perplexity', 'Copilot']) AS assistant),
labels AS (
  SELECT brand, session, max(assistant) AS label
  FROM facts WHERE session IS NOT NULL GROUP BY brand, session HAVING max(assistant) IS NOT NULL
),
attributed AS (
  SELECT f.brand, f.session, f.event_date, f.month, f.region, f.category, f.path, f.event_name, l.label AS assistant
  FROM facts f JOIN labels l ON l.brand = f.brand AND l.session = f.session
  UNION ALL
  SELECT brand, session, event_date, month, region, category, path, event_name, assistant
  FROM facts WHERE session IS NULL AND assistant IS NOT NULL
),
daily AS (
  SELECT d.brand, r.region, d.date,
         coalesce(h.sessions, 0) AS sessions, coalesce(h.users, 0) AS users, coalesce(h.views, 0) AS views,
         coalesce(h.engaged, 0) AS engaged, coalesce(h.conversions, 0) AS conversions,
         coalesce(s.impressions, 0) AS impressions, coalesce(s.clicks, 0) AS clicks,
         coalesce(round_even((s.ps::DOUBLE / nullif(s.impressions, 0) + 1) * 10, 0) / 10, 0.0) AS position
  FROM (SELECT DISTINCT brand, event_date AS date FROM facts UNION SELECT DISTINCT brand, data_date FROM site) d
  CROSS JOIN regions r
  LEFT JOIN (
    SELECT brand, region, event_date AS date, count(DISTINCT session) AS sessions,
           count(DISTINCT user_pseudo_id) AS users,
           count(*) FILTER (WHERE event_name = 'page_view') AS views,
           count(DISTINCT CASE WHEN engaged THEN session END) AS engaged,
           count(*) FILTER (WHERE event_name = 'form_submit') AS conversions
    FROM facts GROUP BY ALL) h ON h.brand = d.brand AND h.region = r.region AND h.date = d.date
  LEFT JOIN (
    SELECT brand, region, data_date AS date, sum(impressions) AS impressions, sum(clicks) AS clicks,
           sum(sum_top_position) AS ps
    FROM site GROUP BY ALL) s ON s.brand = d.brand AND s.region = r.region AND s.date = d.date
),
monthly AS (
  SELECT a.brand, r.region, a.month,
         coalesce(h.sessions, 0) AS sessions, coalesce(h.users, 0) AS users, coalesce(h.views, 0) AS views,
         coalesce(h.engaged, 0) AS engaged, coalesce(h.conversions, 0) AS conversions,
         coalesce(s.impressions, 0) AS impressions, coalesce(s.clicks, 0) AS clicks,
         coalesce(s.ps, 0) AS position_sum
  FROM axis a CROSS JOIN regions r
  LEFT JOIN (
    SELECT brand, region, month, count(DISTINCT session) AS sessions, count(DISTINCT user_pseudo_id) AS users,
           count(*) FILTER (WHERE event_name = 'page_view') AS views,
           count(DISTINCT CASE WHEN engaged THEN session END) AS engaged,
           count(*) FILTER (WHERE event_name = 'form_submit') AS conversions
    FROM facts GROUP BY ALL) h ON h.brand = a.brand AND h.region = r.region AND h.month = a.month
  LEFT JOIN (
    SELECT brand, region, month, sum(impressions) AS impressions, sum(clicks) AS clicks,
           sum(sum_top_position) AS ps
    FROM site GROUP BY ALL) s ON s.brand = a.brand AND s.region = r.region AND s.month = a.month
),
ai_region_months AS (
  SELECT a.brand, r.region, a.month, coalesce(h.sessions, 0) AS sessions, coalesce(h.conversions, 0) AS conversions
  FROM (SELECT DISTINCT brand, month FROM attributed) a CROSS JOIN regions r
  LEFT JOIN (
    SELECT brand, region, month, count(DISTINCT session) AS sessions,
           count(*) FILTER (WHERE event_name = 'form_submit') AS conversions
    FROM attributed GROUP BY ALL) h ON h.brand = a.brand AND h.region = r.region AND h.month = a.month
),
market_map(country, market) AS (VALUES
  ('United States', 'USA'), ('United Kingdom', 'UK'), ('Canada', 'Canada'), ('Australia', 'Australia'),
  ('United Arab Emirates', 'Middle East'), ('Saudi Arabia', 'Middle East'), ('Qatar', 'Middle East'),
  ('Kuwait', 'Middle East'), ('Bahrain', 'Middle East'), ('Oman', 'Middle East'),
  ('Pakistan', 'South Asia'), ('India', 'South Asia'), ('Bangladesh', 'South Asia'),
  ('Germany', 'Europe'), ('France', 'Europe'), ('Netherlands', 'Europe'), ('Ireland', 'Europe'),
  ('Spain', 'Europe'), ('Italy', 'Europe'),
  ('Singapore', 'APAC'), ('Malaysia', 'APAC'), ('Philippines', 'APAC')
),
market_pages AS (
  SELECT p.brand, p.country,
         coalesce(mm.market, 'Other') AS market,
         CASE WHEN p.path IS NULL OR p.path = '' THEN 'Other'
              WHEN p.v1 = '' THEN 'Homepage'
              WHEN p.v1 = '/blog' OR starts_with(p.v1, '/blog/') THEN 'Blogs'
              WHEN p.v1 = '/blogs' OR starts_with(p.v1, '/blogs/') THEN 'Blogs'
              WHEN p.v1 = '/case-studies' OR starts_with(p.v1, '/case-studies/') THEN 'Case Studies'
              WHEN p.v1 = '/case-study' OR starts_with(p.v1, '/case-study/') THEN 'Case Studies'
              WHEN p.v1 = '/portfolio' OR starts_with(p.v1, '/portfolio/') THEN 'Case Studies'
              WHEN p.v1 = '/services' OR starts_with(p.v1, '/services/') THEN 'Services'
              WHEN p.v1 = '/solutions' OR starts_with(p.v1, '/solutions/') THEN 'Solutions'
              WHEN p.v1 = '/industries' OR starts_with(p.v1, '/industries/') THEN 'Industries'
              WHEN p.v1 = '/technologies' OR starts_with(p.v1, '/technologies/') THEN 'Technologies'
              WHEN p.v1 = '/about' OR starts_with(p.v1, '/about/') THEN 'Company'
              WHEN p.v1 = '/careers' OR starts_with(p.v1, '/careers/') THEN 'Company'
              WHEN p.v1 = '/contact' OR starts_with(p.v1, '/contact/') THEN 'Company'
              WHEN p.v1 = '/resources' OR starts_with(p.v1, '/resources/') THEN 'Resources'
              WHEN p.v1 = '/ebooks' OR starts_with(p.v1, '/ebooks/') THEN 'Resources'
              WHEN p.v1 = '/whitepapers' OR starts_with(p.v1, '/whitepapers/') THEN 'Resources'
              ELSE 'Other' END AS category,
         p.path, p.title, p.sessions::BIGINT AS sessions, p.users::BIGINT AS users,
         coalesce(u.clicks, 0)::BIGINT AS clicks, coalesce(u.impressions, 0)::BIGINT AS impressions,
         coalesce(round_even((u.ps::DOUBLE / nullif(u.impressions, 0) + 1) * 100, 0) / 100, 0.0) AS avg_position
  FROM (
    SELECT brand, country, path, regexp_replace(lower(split_part(path, '?', 1)), '/+$', '') AS v1,
           count(DISTINCT session) AS sessions, count(DISTINCT user_pseudo_id) AS users,
           max(page_title) FILTER (WHERE page_title <> '') AS title
    FROM facts
    WHERE event_name = 'page_view' AND page_location IS NOT NULL
      AND regexp_replace(page_location, '^https?://[^/]+', '') <> ''
    GROUP BY brand, country, path) p
  LEFT JOIN (
    SELECT brand, regexp_replace(url, '^https?://[^/]+', '') AS path, sum(impressions) AS impressions,
           sum(clicks) AS clicks, sum(sum_position) AS ps
    FROM search GROUP BY ALL) u ON u.brand = p.brand AND u.path = p.path
  LEFT JOIN market_map mm ON mm.country = regexp_replace(p.country, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
),
page_months AS (
  SELECT p.brand, p.region, p.category, p.path, a.month, p.title,
         coalesce(e.views, 0) AS views, coalesce(e.sessions, 0) AS sessions, coalesce(e.engaged, 0) AS engaged,
         coalesce(s.impressions, 0) AS impressions, coalesce(s.clicks, 0) AS clicks,
         coalesce(s.ps, 0) AS position_sum
  FROM (
    SELECT brand, region, category, path, max(page_title) FILTER (WHERE page_title <> '') AS title
    FROM facts WHERE path IS NOT NULL AND path <> '' AND path <> '/' GROUP BY ALL) p
  JOIN axis a ON a.brand = p.brand
  LEFT JOIN (
    SELECT brand, region, category, path, month, count(*) FILTER (WHERE event_name = 'page_view') AS views,
           count(DISTINCT session) AS sessions, count(DISTINCT CASE WHEN engaged THEN session END) AS engaged
    FROM facts WHERE path IS NOT NULL AND path <> '' AND path <> '/' GROUP BY ALL) e
    ON e.brand = p.brand AND e.region = p.region AND e.category = p.category AND e.path = p.path AND e.month = a.month
  LEFT JOIN (
    SELECT brand, region, path, month, sum(impressions) AS impressions, sum(clicks) AS clicks,
           sum(sum_position) AS ps
    FROM search GROUP BY ALL) s
    ON s.brand = p.brand AND s.region = p.region AND s.path = p.path AND s.month = a.month
),
range_days AS (
  SELECT DISTINCT brand, date FROM daily WHERE date BETWEEN DATE '2026-02-10' AND DATE '2026-04-20'
),
month_weights AS (
  SELECT brand, month, count(*)::DOUBLE / day(last_day(month)) AS weight
  FROM (SELECT brand, date_trunc('month', date)::DATE AS month FROM range_days)
  GROUP BY brand, month
),
category_months AS (
  SELECT g.brand, g.region, g.category, a.month,
         coalesce(h.views, 0) AS views, coalesce(h.sessions, 0) AS sessions, coalesce(h.engaged, 0) AS engaged,
         coalesce(c.impressions, 0) AS impressions, coalesce(c.clicks, 0) AS clicks,
         coalesce(c.position_sum, 0) AS position_sum
  FROM (
    SELECT brand, region, category FROM facts
    UNION
    SELECT s.brand, s.region,
           CASE WHEN s.path = '' OR s.path = '/' THEN 'Home/Root'
                WHEN regexp_matches(s.path, '^/services') THEN 'Service Pages'
                WHEN regexp_matches(s.path, '^/blogs?(/|$)') THEN 'Blogs'
                WHEN regexp_matches(s.path, '^/webinars?(/|$)') THEN 'Webinars'
                WHEN regexp_matches(s.path, '^/white-papers?(/|$)') THEN 'White Papers & Reports'
                WHEN regexp_matches(s.path, '^/podcast') THEN 'Podcasts'
                WHEN regexp_matches(s.path, '^/(about|company|careers|contact|our-customers|how-we-work|press-kit|leadership|partners|our-team)') THEN 'Other/Corporate'
                ELSE 'Other Content' END
    FROM search s JOIN axis x ON x.brand = s.brand AND x.month = s.month) g
  JOIN axis a ON a.brand = g.brand
  LEFT JOIN (
    SELECT brand, region, category, month, count(*) FILTER (WHERE event_name = 'page_view') AS views,
           count(DISTINCT session) AS sessions, count(DISTINCT CASE WHEN engaged THEN session END) AS engaged
    FROM facts GROUP BY ALL) h
    ON h.brand = g.brand AND h.region = g.region AND h.category = g.category AND h.month = a.month
  LEFT JOIN (
    SELECT s.brand, s.region,
           CASE WHEN s.path = '' OR s.path = '/' THEN 'Home/Root'
                WHEN regexp_matches(s.path, '^/services') THEN 'Service Pages'
                WHEN regexp_matches(s.path, '^/blogs?(/|$)') THEN 'Blogs'
                WHEN regexp_matches(s.path, '^/webinars?(/|$)') THEN 'Webinars'
                WHEN regexp_matches(s.path, '^/white-papers?(/|$)') THEN 'White Papers & Reports'
                WHEN regexp_matches(s.path, '^/podcast') THEN 'Podcasts'
                WHEN regexp_matches(s.path, '^/(about|company|careers|contact|our-customers|how-we-work|press-kit|leadership|partners|our-team)') THEN 'Other/Corporate'
                ELSE 'Other Content' END AS category,
           s.month, sum(s.impressions) AS impressions, sum(s.clicks) AS clicks, sum(s.sum_position) AS position_sum
    FROM search s JOIN axis x ON x.brand = s.brand AND x.month = s.month GROUP BY ALL) c
    ON c.brand = g.brand AND c.region = g.region AND c.category = g.category AND c.month = a.month
),
organic_months AS (
  SELECT a.brand, r.region, a.month, coalesce(o.sessions, 0) AS sessions
  FROM axis a CROSS JOIN regions r
  LEFT JOIN (
    SELECT brand, region, month, count(DISTINCT session) AS sessions
    FROM facts WHERE lower(medium) = 'organic' GROUP BY ALL) o
    ON o.brand = a.brand AND o.region = r.region AND o.month = a.month
),
month_units AS (
  SELECT brand, month, count(*) * (377580 // day(last_day(month))) AS units
  FROM (SELECT brand, date_trunc('month', date)::DATE AS month FROM range_days)
  GROUP BY brand, month
)
