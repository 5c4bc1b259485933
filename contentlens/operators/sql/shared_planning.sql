-- Shared common table expressions for growth planning: organic baseline, article yield,
-- search-fix inventory and action list, conversion rates, planning inputs and plans.
organic_scoped AS (
  SELECT brand, region AS scope, month, sessions FROM organic_months
  UNION ALL
  SELECT brand, 'All', month, sum(sessions) FROM organic_months GROUP BY brand, month
),
plan_baseline AS (
  SELECT s.brand, s.scope, round_even(avg(s.sessions), 0)::BIGINT AS baseline
  FROM organic_scoped s JOIN (
    SELECT brand, month FROM (
      SELECT brand, month, row_number() OVER (PARTITION BY brand ORDER BY month DESC) AS age FROM axis)
    WHERE age <= 3) r ON r.brand = s.brand AND r.month = s.month
  GROUP BY s.brand, s.scope
),
article_months AS (
  SELECT brand, region, path, month, count(DISTINCT session) AS sessions
  FROM facts
  WHERE event_name = 'page_view' AND lower(medium) = 'organic' AND regexp_matches(path, '^/blog/[a-z]')
  GROUP BY ALL
),
plan_yield AS (
  SELECT brand, scope, round_even(avg(yield) * 10, 0) / 10 AS yield_mean FROM (
    SELECT brand, scope, path, avg(sessions) FILTER (WHERE sessions > 0) AS yield
    FROM (SELECT brand, region AS scope, path, month, sessions FROM article_months
          UNION ALL
          SELECT brand, 'All', path, month, sum(sessions) FROM article_months GROUP BY brand, path, month)
    GROUP BY ALL HAVING sum(sessions) >= 6)
  GROUP BY ALL
),
fix_rows AS (
  SELECT brand, region AS scope, path, impressions, clicks, sum_position
  FROM (SELECT s.* FROM search s JOIN axis a ON a.brand = s.brand AND a.month = s.month
        WHERE s.path IS NOT NULL AND s.path <> '')
  UNION ALL
  SELECT s.brand, 'All', s.path, s.impressions, s.clicks, s.sum_position
  FROM search s JOIN axis a ON a.brand = s.brand AND a.month = s.month WHERE s.path IS NOT NULL AND s.path <> ''
),
fixes AS (
  SELECT *, row_number() OVER (PARTITION BY brand, scope ORDER BY uplift DESC, path) AS rank FROM (
    SELECT brand, scope, path, round_even(greatest(0.0, m_impr * 0.04 - m_clicks), 0)::BIGINT AS uplift
    FROM (SELECT brand, scope, path, sum(impressions)::DOUBLE / 6.0 AS m_impr, sum(clicks)::DOUBLE / 6.0 AS m_clicks,
                 sum(sum_position)::DOUBLE / nullif(sum(impressions), 0) + 1 AS pos
          FROM fix_rows GROUP BY ALL)
    WHERE m_impr >= 100 AND m_clicks / nullif(m_impr, 0) < 0.03 AND pos < 20)
),
plan_fixes AS (
  SELECT brand, scope, sum(uplift) FILTER (WHERE rank <= 20) AS uplift_top20,
         count(*) FILTER (WHERE rank <= 15) AS n_actions
  FROM fixes GROUP BY ALL
),
plan_rates AS (
  SELECT brand, scope, coalesce(round_even(c::DOUBLE / nullif(s, 0) * 10000, 0) / 10000, 0.0) AS conversion_rate
  FROM (SELECT brand, region AS scope, sum(sessions) AS s, sum(conversions) AS c FROM monthly GROUP BY ALL
        UNION ALL
        SELECT brand, 'All', sum(sessions), sum(conversions) FROM monthly GROUP BY brand)
),
plan_inputs AS (
  SELECT b.brand, sc.scope, coalesce(pb.baseline, 0) AS baseline, coalesce(py.yield_mean, 0.0) AS yield_mean,
         coalesce(pf.uplift_top20, 0) AS uplift_top20, coalesce(pf.n_actions, 0) AS n_actions,
         coalesce(pr.conversion_rate, 0.0) AS conversion_rate
  FROM (SELECT DISTINCT brand FROM facts) b CROSS JOIN scopes sc
  LEFT JOIN plan_baseline pb ON pb.brand = b.brand AND pb.scope = sc.scope
  LEFT JOIN plan_yield py ON py.brand = b.brand AND py.scope = sc.scope
  LEFT JOIN plan_fixes pf ON pf.brand = b.brand AND pf.scope = sc.scope
  LEFT JOIN plan_rates pr ON pr.brand = b.brand AND pr.scope = sc.scope
),
plan_base AS (
  SELECT i.brand, i.scope, s.scenario, i.baseline, i.conversion_rate,
         CASE WHEN i.yield_mean = 0 THEN 3.9 ELSE i.yield_mean END AS article_yield,
         floor(i.baseline::DOUBLE * s.target_pct / 100.0 + 0.5)::BIGINT AS lift,
         (CASE WHEN i.n_actions >= 3 * s.fixes_per_month
               THEN (SELECT coalesce(sum(f.uplift), 0) FROM fixes f
                     WHERE f.brand = i.brand AND f.scope = i.scope AND f.rank <= 3 * s.fixes_per_month)
               ELSE i.uplift_top20 END)::BIGINT AS potential,
         s.capture_pct, s.articles_per_month
  FROM plan_inputs i CROSS JOIN scenarios s
  WHERE i.baseline > 0
),
plans AS (
  SELECT *, greatest(0, ceil((lift - from_fixes) / article_yield))::BIGINT AS needed,
         ceil(lift / article_yield)::BIGINT AS content_only,
         floor(articles_per_month * 3 * article_yield + 0.5)::BIGINT AS matured
  FROM (SELECT *, floor(potential * capture_pct / 100.0 + 0.5)::BIGINT AS from_fixes FROM plan_base)
)
