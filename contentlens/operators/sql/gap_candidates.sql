-- Per scope, the 25 search paths with most impressions in axis months (at least 300), by month.
WITH {{shared_facts}},
rows AS (
  SELECT s.* FROM search s JOIN axis a ON a.brand = s.brand AND a.month = s.month
  WHERE s.path IS NOT NULL AND s.path <> ''
),
scoped AS (
  SELECT brand, region AS scope, path, month, impressions, clicks, sum_position FROM rows
  UNION ALL
  SELECT brand, 'All', path, month, impressions, clicks, sum_position FROM rows
),
kept AS (
  SELECT * FROM (
    SELECT brand, scope, path, sum(impressions) AS total,
           row_number() OVER (PARTITION BY brand, scope ORDER BY sum(impressions) DESC, path) AS rank
    FROM scoped GROUP BY brand, scope, path)
  WHERE rank <= 25 AND total >= 300
)
SELECT s.brand, s.scope, k.rank::INTEGER AS rank, s.path, s.month, sum(s.impressions)::BIGINT AS impressions,
       sum(s.clicks)::BIGINT AS clicks, sum(s.sum_position)::BIGINT AS position_sum
FROM scoped s JOIN kept k ON k.brand = s.brand AND k.scope = s.scope AND k.path = s.path
GROUP BY s.brand, s.scope, k.rank, s.path, s.month
