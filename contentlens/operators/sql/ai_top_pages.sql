-- The 15 paths with most assistant sessions per brand, with conversions and main assistant.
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
labels AS (
  SELECT brand, session, max(assistant) AS label FROM facts WHERE session IS NOT NULL GROUP BY ALL HAVING max(assistant) IS NOT NULL
),
att AS (
  SELECT f.brand, f.session, f.path, f.event_name, l.label AS assistant
  FROM facts f JOIN labels l ON l.brand = f.brand AND l.session = f.session
  UNION ALL
  SELECT brand, session, path, event_name, assistant FROM facts WHERE session IS NULL AND assistant IS NOT NULL
),
per AS (
  SELECT brand, path, count(DISTINCT session) AS sessions, count(*) FILTER (WHERE event_name = 'form_submit') AS conversions
  FROM att GROUP BY ALL
),
hits AS (SELECT brand, path, assistant, count(*) AS n FROM att GROUP BY ALL),
main AS (
  SELECT brand, path, assistant FROM (
    SELECT *, row_number() OVER (PARTITION BY brand, path ORDER BY n DESC, assistant) AS k FROM hits) WHERE k = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY brand ORDER BY sessions DESC, path ASC NULLS FIRST) AS rank FROM per
)
SELECT r.brand, r.rank::INTEGER AS rank, CASE WHEN r.path IS NULL OR r.path = '' THEN '/' ELSE r.path END AS path,
       r.sessions::BIGINT AS sessions, r.conversions::BIGINT AS conversions, m.assistant
FROM ranked r LEFT JOIN main m ON m.brand = r.brand AND m.path IS NOT DISTINCT FROM r.path
WHERE r.rank <= 15
