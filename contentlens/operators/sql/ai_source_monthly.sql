-- Assistant sessions per brand, scope, month and each of the five assistants, zero-filled.
WITH {{shared_facts}},
per AS (
  SELECT brand, region, month, assistant, count(DISTINCT session) AS sessions FROM attributed GROUP BY ALL
),
grid AS (
  SELECT m.brand, r.region, m.month, a.assistant
  FROM (SELECT DISTINCT brand, month FROM attributed) m CROSS JOIN regions r CROSS JOIN assistants a
),
reg AS (
  SELECT g.brand, g.region, g.month, g.assistant, coalesce(p.sessions, 0) AS sessions
  FROM grid g LEFT JOIN per p
    ON p.brand = g.brand AND p.region = g.region AND p.month = g.month AND p.assistant = g.assistant
)
SELECT brand, region AS scope, month, assistant, sessions::BIGINT AS sessions FROM reg
UNION ALL
SELECT brand, 'All', month, assistant, sum(sessions)::BIGINT FROM reg GROUP BY brand, month, assistant
