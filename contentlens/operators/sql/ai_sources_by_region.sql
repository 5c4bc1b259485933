-- Assistants ranked per brand and region by summed monthly sessions; zero rows only for silent regions.
WITH {{shared_facts}},
per AS (
  SELECT brand, region, assistant, count(DISTINCT session) AS sessions
  FROM attributed GROUP BY brand, region, month, assistant
),
grid AS (
  SELECT b.brand, r.region, a.assistant
  FROM (SELECT DISTINCT brand FROM attributed) b CROSS JOIN regions r CROSS JOIN assistants a
),
tot AS (
  SELECT g.brand, g.region, g.assistant, coalesce(sum(p.sessions), 0) AS sessions
  FROM grid g LEFT JOIN per p ON p.brand = g.brand AND p.region = g.region AND p.assistant = g.assistant
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY brand, region ORDER BY sessions DESC, assistant) AS rank,
         sum(sessions) OVER (PARTITION BY brand, region) AS region_total
  FROM tot
)
SELECT brand, region, rank::INTEGER AS rank, assistant, sessions::BIGINT AS sessions
FROM ranked WHERE sessions > 0 OR region_total = 0
