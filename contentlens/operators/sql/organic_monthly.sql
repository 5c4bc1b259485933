-- Sessions with an organic hit per brand, scope and axis month; All sums regions.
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
regions AS (SELECT unnest(['USA', 'MENA', 'Europe', 'RoW']) AS region),
org AS (
  SELECT brand, region, month, count(DISTINCT session) AS sessions FROM facts WHERE lower(medium) = 'organic' GROUP BY ALL
),
regional AS (
  SELECT a.brand, r.region AS scope, a.month, coalesce(o.sessions, 0) AS sessions
  FROM axis a CROSS JOIN regions r LEFT JOIN org o ON o.brand = a.brand AND o.region = r.region AND o.month = a.month
)
SELECT brand, scope, month, sessions::BIGINT AS sessions FROM regional
UNION ALL
SELECT brand, 'All', month, sum(sessions)::BIGINT FROM regional GROUP BY brand, month
