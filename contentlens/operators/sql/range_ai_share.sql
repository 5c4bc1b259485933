-- Assistant sessions in 2026-02-10..2026-04-20 per brand and scope and their share of the five.
WITH {{shared_facts}},
per AS (
  SELECT brand, region, assistant, event_date AS date, count(DISTINCT session) AS sessions
  FROM attributed GROUP BY ALL
),
reg AS (
  SELECT d.brand, d.region AS scope, a.assistant,
         coalesce(sum(p.sessions) FILTER (WHERE d.date BETWEEN DATE '2026-02-10' AND DATE '2026-04-20'), 0) AS sessions
  FROM daily d CROSS JOIN assistants a
  LEFT JOIN per p ON p.brand = d.brand AND p.region = d.region AND p.date = d.date AND p.assistant = a.assistant
  GROUP BY ALL
),
scoped AS (
  SELECT * FROM reg
  UNION ALL
  SELECT brand, 'All', assistant, sum(sessions) FROM reg GROUP BY brand, assistant
)
SELECT brand, scope, assistant, sessions::BIGINT AS sessions,
       coalesce(sessions::DOUBLE / nullif(sum(sessions) OVER (PARTITION BY brand, scope), 0), 0.0) AS share
FROM scoped
