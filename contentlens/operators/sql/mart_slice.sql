-- Slice of the top pages mart: category Blogs, all markets, first 50 rows per brand by sessions.
WITH {{shared_facts}},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY brand, market, category
                               ORDER BY sessions DESC, country ASC NULLS FIRST, path ASC NULLS FIRST) AS rk
  FROM market_pages
),
top_pages AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY brand, market, category, path ORDER BY rk) AS best
    FROM ranked WHERE rk <= 50) WHERE best = 1
),
sliced AS (
  SELECT *, row_number() OVER (PARTITION BY brand ORDER BY sessions DESC, brand, market, path) AS rank
  FROM top_pages WHERE category = 'Blogs'
)
SELECT brand, rank::INTEGER AS rank, market, category, path, title, sessions, users, clicks, impressions,
       avg_position
FROM sliced WHERE rank <= 50
