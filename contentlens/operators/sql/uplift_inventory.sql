-- Per brand with events and scope: eligible search-fix pages and their uplift over all, top 10 and top 20.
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
  SELECT *, round_even(greatest(0.0, m_impr * 0.04 - m_clicks), 0)::BIGINT AS uplift
  FROM per WHERE m_impr >= 100 AND m_clicks / nullif(m_impr, 0) < 0.03 AND pos < 20
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY brand, scope ORDER BY uplift DESC, path) AS rank FROM eligible
),
agg AS (
  SELECT brand, scope, count(*) AS pages, sum(uplift) AS uplift_all,
         sum(uplift) FILTER (WHERE rank <= 10) AS uplift_top10, sum(uplift) FILTER (WHERE rank <= 20) AS uplift_top20
  FROM ranked GROUP BY ALL
)
SELECT b.brand, s.scope, coalesce(a.pages, 0)::BIGINT AS pages, coalesce(a.uplift_all, 0)::BIGINT AS uplift_all,
       coalesce(a.uplift_top10, 0)::BIGINT AS uplift_top10, coalesce(a.uplift_top20, 0)::BIGINT AS uplift_top20
FROM (SELECT DISTINCT brand FROM facts) b CROSS JOIN scopes s
LEFT JOIN agg a ON a.brand = b.brand AND a.scope = s.scope
