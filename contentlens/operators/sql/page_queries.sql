-- Each page's 25 queries with most impressions, with clicks, CTR % and position.
WITH q AS (
  SELECT brand, regexp_replace(regexp_replace(url, '^https?://[^/]+', ''), '[?#].*$', '') AS path, query,
         sum(impressions) AS impressions, sum(clicks) AS clicks, sum(sum_position) AS sp
  FROM search_urls
  WHERE data_date >= DATE '2026-01-01' AND query IS NOT NULL AND query <> ''
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY brand, path ORDER BY impressions DESC, query) AS rank FROM q
)
SELECT brand, path, rank::INTEGER AS rank, query, impressions::BIGINT AS impressions, clicks::BIGINT AS clicks,
       round_even(clicks * 100.0 / impressions * 100, 0) / 100 AS ctr_pct,
       round_even((sp::DOUBLE / impressions + 1) * 10, 0) / 10 AS position
FROM ranked WHERE rank <= 25
