-- Traffic and site search per brand, scope and day; All sums the region rows, position 0.
WITH ev AS (
  SELECT brand,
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
),
site AS (
  SELECT brand, data_date,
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
days AS (SELECT DISTINCT brand, event_date AS date FROM facts UNION SELECT DISTINCT brand, data_date FROM site),
regions AS (SELECT unnest(['USA', 'MENA', 'Europe', 'RoW']) AS region),
hits AS (
  SELECT brand, region, event_date AS date, count(DISTINCT session) AS sessions, count(DISTINCT user_pseudo_id) AS users,
         count(*) FILTER (WHERE event_name = 'page_view') AS views,
         count(DISTINCT CASE WHEN engaged THEN session END) AS engaged,
         count(*) FILTER (WHERE event_name = 'form_submit') AS conversions
  FROM facts GROUP BY ALL
),
srch AS (
  SELECT brand, region, data_date AS date, sum(impressions) AS impressions, sum(clicks) AS clicks,
         sum(sum_top_position) AS ps
  FROM site GROUP BY ALL
),
regional AS (
  SELECT d.brand, r.region AS scope, d.date,
         coalesce(h.sessions, 0) AS sessions, coalesce(h.users, 0) AS users, coalesce(h.views, 0) AS views,
         coalesce(h.engaged, 0) AS engaged, coalesce(h.conversions, 0) AS conversions,
         coalesce(s.impressions, 0) AS impressions, coalesce(s.clicks, 0) AS clicks,
         coalesce(round_even((s.ps::DOUBLE / nullif(s.impressions, 0) + 1) * 10, 0) / 10, 0.0) AS position
  FROM days d CROSS JOIN regions r
  LEFT JOIN hits h ON h.brand = d.brand AND h.region = r.region AND h.date = d.date
  LEFT JOIN srch s ON s.brand = d.brand AND s.region = r.region AND s.date = d.date
)
SELECT brand, scope, date, sessions::BIGINT AS sessions, users::BIGINT AS users, views::BIGINT AS views,
       engaged::BIGINT AS engaged, conversions::BIGINT AS conversions, impressions::BIGINT AS impressions,
       clicks::BIGINT AS clicks, position
FROM regional
UNION ALL
SELECT brand, 'All', date, sum(sessions)::BIGINT, sum(users)::BIGINT, sum(views)::BIGINT, sum(engaged)::BIGINT,
       sum(conversions)::BIGINT, sum(impressions)::BIGINT, sum(clicks)::BIGINT, 0.0
FROM regional GROUP BY brand, date
