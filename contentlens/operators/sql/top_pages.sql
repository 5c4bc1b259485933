-- The eight most viewed pages per brand, region and category, with all their monthly rows.
WITH {{shared_facts}},
totals AS (SELECT brand, region, category, path, sum(views) AS total FROM page_months GROUP BY ALL),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY brand, region, category ORDER BY total DESC, path) AS rank
    FROM totals) WHERE rank <= 8
)
SELECT p.brand, p.region, p.category, k.rank::INTEGER AS rank, p.path, p.month, p.title,
       p.views::BIGINT AS views, p.sessions::BIGINT AS sessions, p.engaged::BIGINT AS engaged,
       p.impressions::BIGINT AS impressions, p.clicks::BIGINT AS clicks, p.position_sum::BIGINT AS position_sum
FROM page_months p JOIN kept k
  ON k.brand = p.brand AND k.region = p.region AND k.category = p.category AND k.path = p.path
