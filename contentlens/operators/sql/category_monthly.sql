-- Views, sessions, engagement and search per brand, region, category and axis month.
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
axis AS (SELECT DISTINCT brand, month FROM facts),
hits AS (
  SELECT brand, region, category, month, count(*) FILTER (WHERE event_name = 'page_view') AS views,
         count(DISTINCT session) AS sessions, count(DISTINCT CASE WHEN engaged THEN session END) AS engaged
  FROM facts GROUP BY ALL
),
sf AS (
  SELECT s.brand, date_trunc('month', s.data_date)::DATE AS month,
         regexp_replace(regexp_replace(s.url, '^https?://[^/]+', ''), '[?#].*$', '') AS path,
         CASE WHEN s.country = 'usa' THEN 'USA'
              WHEN s.country IN ('are','sau','egy','qat','kwt','bhr','omn','jor','lbn','irq','mar',
                                 'tun','dza','isr','pse','yem','lby','syr') THEN 'MENA'
              WHEN s.country IN ('gbr','deu','nld','irl','fra','esp','ita','pol','bel','swe','che',
                                 'dnk','nor','aut','prt','fin','cze','rou','grc','hun','ukr','lva','ltu','est',
                                 'lux','bgr','hrv','svk','svn','srb','isl') THEN 'Europe'
              ELSE 'RoW' END AS region,
         s.impressions, s.clicks, s.sum_position
  FROM search_urls s WHERE s.data_date >= DATE '2026-01-01'
),
srch AS (
  SELECT sf.brand, region,
         CASE WHEN path = '' OR path = '/' THEN 'Home/Root'
              WHEN regexp_matches(path, '^/services') THEN 'Service Pages'
              WHEN regexp_matches(path, '^/blogs?(/|$)') THEN 'Blogs'
              WHEN regexp_matches(path, '^/webinars?(/|$)') THEN 'Webinars'
              WHEN regexp_matches(path, '^/white-papers?(/|$)') THEN 'White Papers & Reports'
              WHEN regexp_matches(path, '^/podcast') THEN 'Podcasts'
              WHEN regexp_matches(path, '^/(about|company|careers|contact|our-customers|how-we-work|press-kit|leadership|partners|our-team)') THEN 'Other/Corporate'
              ELSE 'Other Content' END AS category,
         sf.month, sum(impressions) AS impressions, sum(clicks) AS clicks, sum(sum_position) AS position_sum
  FROM sf JOIN axis a ON a.brand = sf.brand AND a.month = sf.month GROUP BY ALL
),
groups AS (SELECT brand, region, category FROM hits UNION SELECT brand, region, category FROM srch)
SELECT g.brand, g.region, g.category, a.month,
       coalesce(h.views, 0)::BIGINT AS views, coalesce(h.sessions, 0)::BIGINT AS sessions,
       coalesce(h.engaged, 0)::BIGINT AS engaged, coalesce(s.impressions, 0)::BIGINT AS impressions,
       coalesce(s.clicks, 0)::BIGINT AS clicks, coalesce(s.position_sum, 0)::BIGINT AS position_sum
FROM groups g JOIN axis a ON a.brand = g.brand
LEFT JOIN hits h ON h.brand = g.brand AND h.region = g.region AND h.category = g.category AND h.month = a.month
LEFT JOIN srch s ON s.brand = g.brand AND s.region = g.region AND s.category = g.category AND s.month = a.month
