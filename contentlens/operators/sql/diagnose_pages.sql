-- Verdict per page from its top query among its 25 kept queries.
WITH {{shared_facts}},
per AS (
  SELECT brand, path, query, sum(impressions) AS impressions, sum(clicks) AS clicks, sum(sum_position) AS ps
  FROM search WHERE query IS NOT NULL AND query <> '' GROUP BY ALL
),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY brand, path ORDER BY impressions DESC, query) AS rank,
         round_even(clicks::DOUBLE * 100.0 / nullif(impressions, 0) * 100, 0) / 100 AS ctr_pct,
         round_even((ps::DOUBLE / nullif(impressions, 0) + 1) * 10, 0) / 10 AS position
  FROM per
),
pages AS (
  SELECT brand, path, sum(impressions) AS kept_impressions FROM kept WHERE rank <= 25 GROUP BY ALL
),
top AS (
  SELECT k.brand, k.path, k.query, k.impressions::DOUBLE / p.kept_impressions AS share, k.ctr_pct, k.position
  FROM kept k JOIN pages p ON p.brand = k.brand AND p.path IS NOT DISTINCT FROM k.path
  WHERE k.rank = 1
)
SELECT brand, path, query AS top_query, share, ctr_pct, position,
       CASE WHEN share > 0.6 AND position < 5 AND ctr_pct < 0.5 THEN 'locked_head_term'
            WHEN position < 4 AND ctr_pct < 1 THEN 'serp_feature'
            WHEN position >= 8 THEN 'ranking'
            ELSE 'snippet' END AS verdict
FROM top
