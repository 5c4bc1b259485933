-- Typical monthly organic sessions of a blog article per brand and scope.
WITH {{shared_facts}},
regional AS (
  SELECT brand, region, path, month, count(DISTINCT session) AS sessions
  FROM facts
  WHERE event_name = 'page_view' AND lower(medium) = 'organic' AND regexp_matches(path, '^/blog/[a-z]')
  GROUP BY ALL
),
scoped AS (
  SELECT brand, region AS scope, path, month, sessions FROM regional
  UNION ALL
  SELECT brand, 'All', path, month, sum(sessions) FROM regional GROUP BY brand, path, month
),
articles AS (
  SELECT brand, scope, path, avg(sessions) FILTER (WHERE sessions > 0) AS yield
  FROM scoped GROUP BY ALL HAVING sum(sessions) >= 6
),
stats AS (
  SELECT brand, scope, quantile_cont(yield, 0.5) AS median, round_even(avg(yield) * 10, 0) / 10 AS mean,
         count(*) AS articles
  FROM articles GROUP BY ALL
)
SELECT b.brand, s.scope, coalesce(t.median, 0.0) AS median, coalesce(t.mean, 0.0) AS mean,
       coalesce(t.articles, 0)::BIGINT AS articles
FROM (SELECT DISTINCT brand FROM facts) b CROSS JOIN scopes s
LEFT JOIN stats t ON t.brand = b.brand AND t.scope = s.scope
