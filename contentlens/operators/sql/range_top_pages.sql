-- Top blog pages of every region prorated to 2026-02-10..2026-04-20, most viewed first.
WITH {{shared_facts}},
totals AS (SELECT brand, region, category, path, sum(views) AS total FROM page_months GROUP BY ALL),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY brand, region, category ORDER BY total DESC, path) AS rank
    FROM totals) WHERE rank <= 8 AND category = 'Blogs'
),
sums AS (
  SELECT p.brand, p.region, p.path, max(p.title) AS title,
         sum(p.views * u.units) / 377580.0 AS views, sum(p.sessions * u.units) / 377580.0 AS sessions,
         sum(p.engaged * u.units) / 377580.0 AS engaged, sum(p.impressions * u.units) / 377580.0 AS impressions,
         sum(p.clicks * u.units) / 377580.0 AS clicks, sum(p.position_sum * u.units) / 377580.0 AS position_sum
  FROM page_months p
  JOIN kept k ON k.brand = p.brand AND k.region = p.region AND k.category = p.category AND k.path = p.path
  JOIN month_units u ON u.brand = p.brand AND u.month = p.month
  GROUP BY p.brand, p.region, p.path
)
SELECT brand, row_number() OVER (PARTITION BY brand ORDER BY views DESC, region, path)::INTEGER AS rank,
       region, path, title, views::DOUBLE AS views, sessions::DOUBLE AS sessions,
       impressions::DOUBLE AS impressions, clicks::DOUBLE AS clicks,
       clicks::DOUBLE * 100.0 / nullif(impressions::DOUBLE, 0) AS ctr_pct,
       engaged::DOUBLE * 100.0 / nullif(sessions::DOUBLE, 0) AS engagement_pct,
       position_sum::DOUBLE / nullif(impressions::DOUBLE, 0) + 1 AS position
FROM sums WHERE views > 0
