-- v1 top pages mart: the 50 best page rows per market and category, one (the best-ranked) per path.
WITH {{shared_facts}},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY brand, market, category
                               ORDER BY sessions DESC, country ASC NULLS FIRST, path ASC NULLS FIRST) AS rk
  FROM market_pages
),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY brand, market, category, path ORDER BY rk) AS best
  FROM ranked WHERE rk <= 50
)
SELECT brand, market, category, path, country, title, sessions, users, clicks, impressions, avg_position
FROM kept WHERE best = 1
