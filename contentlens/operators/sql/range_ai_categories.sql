-- Assistant sessions and conversions per category prorated to 2026-02-10..2026-04-20, rounded half up.
WITH {{shared_facts}},
cats AS (
  SELECT brand, region, category, month, count(DISTINCT session) AS sessions,
         count(*) FILTER (WHERE event_name = 'form_submit') AS conversions
  FROM attributed GROUP BY ALL
),
reg AS (
  SELECT c.brand, c.region AS scope, c.category, sum(c.sessions * u.units) AS s, sum(c.conversions * u.units) AS c
  FROM cats c JOIN month_units u ON u.brand = c.brand AND u.month = c.month GROUP BY ALL
),
scoped AS (
  SELECT * FROM reg UNION ALL SELECT brand, 'All', category, sum(s), sum(c) FROM reg GROUP BY brand, category
),
rounded AS (
  SELECT brand, scope, category, floor((s / 377580.0)::DOUBLE + 0.5)::BIGINT AS sessions,
         floor((c / 377580.0)::DOUBLE + 0.5)::BIGINT AS conversions
  FROM scoped
)
SELECT brand, scope, row_number() OVER (PARTITION BY brand, scope ORDER BY sessions DESC, category)::INTEGER AS rank,
       category, sessions, conversions
FROM rounded WHERE sessions > 0
