-- v1 content gap mart: top 500 queries per brand by impressions (at least 50), scored by missed clicks.
WITH q AS (
  SELECT brand, query, sum(impressions) AS impressions, sum(clicks) AS clicks, sum(sum_position) AS sp,
         min(regexp_replace(regexp_replace(url, '^https?://[^/]+', ''), '[?#].*$', '')) AS page_path
  FROM search_urls
  WHERE data_date >= DATE '2026-01-01' AND query IS NOT NULL AND query <> ''
  GROUP BY ALL HAVING sum(impressions) >= 50
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY brand ORDER BY impressions DESC, query) AS rn,
         clicks::DOUBLE / impressions AS ctr, sp::DOUBLE / impressions + 1 AS pos
  FROM q
)
SELECT brand, 'Global' AS region, query, page_path, impressions::BIGINT AS impressions, clicks::BIGINT AS clicks,
       round_even(ctr * 10000, 0) / 10000 AS ctr,
       round_even(pos * 100, 0) / 100 AS avg_position,
       round_even(impressions * (1 - ctr) * (CASE WHEN pos BETWEEN 4 AND 20 THEN 1.0 ELSE 0.4 END) * 100, 0) / 100
         AS opportunity
FROM ranked WHERE rn <= 500
