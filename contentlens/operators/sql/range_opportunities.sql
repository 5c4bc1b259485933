-- The 15 search gap pages per brand and scope for 2026-02-10..2026-04-20, scored and classed.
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
),
sums AS (
  SELECT s.brand, s.scope, s.path,
         (sum(s.impressions * u.units) / 377580.0)::DOUBLE AS impressions,
         (sum(s.clicks * u.units) / 377580.0)::DOUBLE AS clicks,
         (sum(s.sum_position * u.units) / 377580.0)::DOUBLE AS position_sum
  FROM scoped s JOIN kept k ON k.brand = s.brand AND k.scope = s.scope AND k.path = s.path
  JOIN month_units u ON u.brand = s.brand AND u.month = s.month
  GROUP BY s.brand, s.scope, s.path
),
scored AS (
  SELECT brand, scope, path, impressions,
         coalesce(clicks * 100.0 / nullif(impressions, 0), 0.0) AS ctr_pct,
         coalesce(position_sum / nullif(impressions, 0) + 1, 0.0) AS position
  FROM sums WHERE impressions >= 1
),
ranked AS (
  SELECT *, floor(impressions / position + 0.5)::BIGINT AS score FROM scored
)
SELECT brand, scope, rank::INTEGER AS rank, path, impressions, ctr_pct, position, score,
       CASE WHEN position < 4 AND ctr_pct < 2 THEN 'Top Rank / Weak CTR'
            WHEN position >= 4 AND position <= 15 THEN 'Striking Distance'
            WHEN position > 15 AND position <= 25 THEN 'Page 2-3 Push'
            ELSE 'Deep / Low Priority' END AS class
FROM (SELECT *, row_number() OVER (PARTITION BY brand, scope ORDER BY score DESC, path) AS rank FROM ranked)
WHERE rank <= 15
