-- Traffic and site search per brand, region and axis month, zero-filled over the month axis.
WITH ev AS (
  SELECT brand,
         date_trunc('month', strptime(event_date, '%Y%m%d'))::DATE AS month,
         CASE WHEN geo.country = 'United States' THEN 'USA'
              WHEN geo.country IN ('United Arab Emirates','Saudi Arabia','Egypt','Qatar','Kuwait',
                   'Bahrain','Oman','Jordan','Lebanon','Iraq','Morocco','Tunisia','Algeria',
                   'Israel','Palestine','Yemen','Libya','Syria') THEN 'MENA'
              WHEN geo.country IN ('United Kingdom','Germany','Netherlands','Ireland','France','Spain',
                   'Italy','Poland','Belgium','Sweden','Switzerland','Denmark','Norway','Austria',
                   'Portugal','Finland','Czechia','Romania','Greece','Hungary','Ukraine','Latvia',
                   'Lithuania','Estonia','Luxembourg','Bulgaria','Croatia','Slovakia','Slovenia',
                   'Serbia','Iceland') THEN 'Europe'
              ELSE 'RoW' END AS region,
         user_pseudo_id,
         user_pseudo_id || '_' || CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS session,
         event_name,
         list_filter(event_params, lambda x: x.key = 'session_engaged')[1].value.string_value = '1' AS engaged
  FROM web_events WHERE event_date >= '20260101'
),
axis AS (SELECT DISTINCT brand, month FROM ev),
regions AS (SELECT unnest(['USA', 'MENA', 'Europe', 'RoW']) AS region),
hits AS (
  SELECT brand, region, month,
         count(DISTINCT session) AS sessions, count(DISTINCT user_pseudo_id) AS users,
         count(*) FILTER (WHERE event_name = 'page_view') AS views,
         count(DISTINCT CASE WHEN engaged THEN session END) AS engaged,
         count(*) FILTER (WHERE event_name = 'form_submit') AS conversions
  FROM ev GROUP BY ALL
),
site AS (
  SELECT brand, date_trunc('month', data_date)::DATE AS month,
         CASE WHEN country = 'usa' THEN 'USA'
              WHEN country IN ('are','sau','egy','qat','kwt','bhr','omn','jor','lbn','irq','mar',
                               'tun','dza','isr','pse','yem','lby','syr') THEN 'MENA'
              WHEN country IN ('gbr','deu','nld','irl','fra','esp','ita','pol','bel','swe','che',
                               'dnk','nor','aut','prt','fin','cze','rou','grc','hun','ukr','lva','ltu','est',
                               'lux','bgr','hrv','svk','svn','srb','isl') THEN 'Europe'
              ELSE 'RoW' END AS region,
         sum(impressions) AS impressions, sum(clicks) AS clicks, sum(sum_top_position) AS position_sum
  FROM search_site WHERE data_date >= DATE '2026-01-01' GROUP BY ALL
)
SELECT a.brand, r.region, a.month,
       coalesce(h.sessions, 0)::BIGINT AS sessions, coalesce(h.users, 0)::BIGINT AS users,
       coalesce(h.views, 0)::BIGINT AS views, coalesce(h.engaged, 0)::BIGINT AS engaged,
       coalesce(h.conversions, 0)::BIGINT AS conversions,
       coalesce(s.impressions, 0)::BIGINT AS impressions, coalesce(s.clicks, 0)::BIGINT AS clicks,
       coalesce(s.position_sum, 0)::BIGINT AS position_sum,
       coalesce(round_even((s.position_sum::DOUBLE / nullif(s.impressions, 0) + 1) * 10, 0) / 10, 0.0) AS position
FROM axis a CROSS JOIN regions r
LEFT JOIN hits h ON h.brand = a.brand AND h.region = r.region AND h.month = a.month
LEFT JOIN site s ON s.brand = a.brand AND s.region = r.region AND s.month = a.month
