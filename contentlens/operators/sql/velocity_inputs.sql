-- Every growth-planning input per brand with hits and scope, with the scope's ordered fix list.
WITH {{shared_facts}}, {{shared_leads}}, {{shared_tracker}}, {{shared_planning}},
yields AS (
  SELECT brand, scope, quantile_cont(yield, 0.5) AS yield_median, round_even(avg(yield) * 10, 0) / 10 AS yield_mean,
         count(*) AS articles
  FROM (
    SELECT brand, scope, path, avg(sessions) FILTER (WHERE sessions > 0) AS yield
    FROM (SELECT brand, region AS scope, path, month, sessions FROM article_months
          UNION ALL
          SELECT brand, 'All', path, month, sum(sessions) FROM article_months GROUP BY brand, path, month)
    GROUP BY ALL HAVING sum(sessions) >= 6)
  GROUP BY ALL
),
inventory AS (
  SELECT brand, scope, count(*) AS pages, sum(uplift) FILTER (WHERE rank <= 10) AS uplift_top10,
         sum(uplift) FILTER (WHERE rank <= 20) AS uplift_top20,
         list({'rank': rank::INTEGER, 'path': path, 'uplift': uplift, 'play': play} ORDER BY rank)
           FILTER (WHERE rank <= 15) AS actions
  FROM (
    SELECT f.*, CASE WHEN p.pos < 4 THEN 'CTR fix' WHEN p.pos <= 15 THEN 'Striking distance'
                     ELSE 'Page 2-3 push' END AS play
    FROM fixes f JOIN (
      SELECT brand, scope, path, sum(sum_position)::DOUBLE / nullif(sum(impressions), 0) + 1 AS pos
      FROM fix_rows GROUP BY ALL) p ON p.brand = f.brand AND p.scope = f.scope AND p.path = f.path)
  GROUP BY ALL
),
lead_side AS (
  SELECT b.brand,
         coalesce(round_even((SELECT count(*) FROM leads l WHERE l.brand = b.brand AND l.segment = 'Genuine')::DOUBLE
                   / nullif((SELECT count(*) FROM axis a WHERE a.brand = b.brand), 0) * 10, 0) / 10, 0.0) AS leads_per_month,
         (SELECT count(*) FROM mqls m WHERE m.brand = b.brand) AS mqls
  FROM brands b WHERE b.inbound
)
SELECT i.brand, i.scope, i.baseline::BIGINT AS baseline, coalesce(y.yield_median, 0.0) AS yield_median,
       coalesce(y.yield_mean, 0.0) AS yield_mean, coalesce(y.articles, 0)::BIGINT AS articles,
       coalesce(v.pages, 0)::BIGINT AS pages, coalesce(v.uplift_top10, 0)::BIGINT AS uplift_top10,
       coalesce(v.uplift_top20, 0)::BIGINT AS uplift_top20, i.conversion_rate,
       coalesce(l.leads_per_month, 0.0) AS leads_per_month, coalesce(l.mqls, 0)::BIGINT AS mqls,
       coalesce(v.actions, []) AS actions
FROM plan_inputs i
LEFT JOIN yields y ON y.brand = i.brand AND y.scope = i.scope
LEFT JOIN inventory v ON v.brand = i.brand AND v.scope = i.scope
LEFT JOIN lead_side l ON l.brand = i.brand
