-- Per scope, the 15 pages whose click-through most needs fixing, with monthly uplift and play.
WITH {{shared_facts}},
rows AS (
  SELECT s.* FROM search s JOIN axis a ON a.brand = s.brand AND a.month = s.month
  WHERE s.path IS NOT NULL AND s.path <> ''
),
scoped AS (
  SELECT brand, region AS scope, path, impressions, clicks, sum_position FROM rows
  UNION ALL
  SELECT brand, 'All', path, impressions, clicks, sum_position FROM rows
),
per AS (
  SELECT brand, scope, path, sum(impressions)::DOUBLE / 6.0 AS m_impr, sum(clicks)::DOUBLE / 6.0 AS m_clicks,
         sum(sum_position)::DOUBLE / nullif(sum(impressions), 0) + 1 AS pos
  FROM scoped GROUP BY ALL
),
eligible AS (
  SELECT *, m_clicks / nullif(m_impr, 0) AS ctr,
         round_even(greatest(0.0, m_impr * 0.04 - m_clicks), 0)::BIGINT AS uplift
  FROM per
  WHERE m_impr >= 100 AND m_clicks / nullif(m_impr, 0) < 0.03 AND pos < 20
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY brand, scope ORDER BY uplift DESC, path) AS rank FROM eligible
)
SELECT brand, scope, rank::INTEGER AS rank, path, m_impr AS impressions, m_clicks AS clicks,
       round_even(ctr * 100.0 * 100, 0) / 100 AS ctr_pct, round_even(pos * 10, 0) / 10 AS position, uplift,
       CASE WHEN pos < 4 THEN 'CTR fix' WHEN pos <= 15 THEN 'Striking distance' ELSE 'Page 2-3 push' END AS play
FROM ranked WHERE rank <= 15
