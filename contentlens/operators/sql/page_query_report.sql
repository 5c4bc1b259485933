-- Each page's 25 queries with most impressions, their keyword difficulty, and the verdict on its top query.
WITH {{shared_facts}},
{{shared_seo}},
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
),
difficulties AS (
  SELECT keyword, arg_max(keyword_difficulty, (c.fetched_at, i.request_key, i.item_no)) AS kd
  FROM seo_items i JOIN seo_chosen c USING (endpoint, request_key)
  WHERE endpoint = 'keyword_difficulty' AND keyword_difficulty IS NOT NULL GROUP BY keyword
)
SELECT k.brand, k.path,
       (SELECT CASE WHEN share > 0.6 AND position < 5 AND ctr_pct < 0.5 THEN 'locked_head_term'
              WHEN position < 4 AND ctr_pct < 1 THEN 'serp_feature'
              WHEN position >= 8 THEN 'ranking'
              ELSE 'snippet' END
        FROM top t WHERE t.brand = k.brand AND t.path = k.path) AS verdict,
       bool_or(kd IS NOT NULL) AS kd_available,
       list({'rank': rank, 'query': query, 'impressions': impressions, 'clicks': clicks,
             'ctr_pct': ctr_pct, 'position': position, 'kd': kd} ORDER BY rank) AS queries
FROM kept k LEFT JOIN difficulties d ON d.keyword = k.query
WHERE rank <= 25 GROUP BY k.brand, k.path
