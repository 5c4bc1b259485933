-- Category traffic and search prorated to 2026-02-10..2026-04-20 per brand and scope, most viewed first.
WITH {{shared_facts}},
reg AS (
  SELECT c.brand, c.region AS scope, c.category,
         sum(c.views * w.weight) AS views, sum(c.sessions * w.weight) AS sessions,
         sum(c.engaged * w.weight) AS engaged, sum(c.impressions * w.weight) AS impressions,
         sum(c.clicks * w.weight) AS clicks, sum(c.position_sum * w.weight) AS position_sum
  FROM category_months c JOIN month_weights w ON w.brand = c.brand AND w.month = c.month
  GROUP BY ALL
),
scoped AS (
  SELECT * FROM reg
  UNION ALL
  SELECT brand, 'All', category, sum(views), sum(sessions), sum(engaged), sum(impressions), sum(clicks),
         sum(position_sum)
  FROM reg GROUP BY brand, category
)
SELECT brand, scope, row_number() OVER (PARTITION BY brand, scope ORDER BY views DESC, category)::INTEGER AS rank,
       category, views, sessions, impressions, clicks,
       coalesce(clicks * 100.0 / nullif(impressions, 0), 0.0) AS ctr_pct,
       coalesce(position_sum / nullif(impressions, 0) + 1, 0.0) AS position,
       coalesce(engaged / nullif(sessions, 0), 0.0) AS engagement
FROM scoped WHERE views > 0 OR impressions > 0
