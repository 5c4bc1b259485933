-- Monthly regional counts spread evenly over each calendar day of the month.
WITH {{shared_facts}},
spread AS (
  SELECT m.*, unnest(generate_series(m.month, last_day(m.month), INTERVAL 1 DAY))::DATE AS date,
         day(last_day(m.month))::DOUBLE AS n,
         coalesce(round_even((m.position_sum::DOUBLE / nullif(m.impressions, 0) + 1) * 10, 0) / 10, 0.0) AS pos
  FROM monthly m
)
SELECT brand, region, date, sessions / n AS sessions, users / n AS users, views / n AS views,
       engaged / n AS engaged, conversions / n AS conversions, impressions / n AS impressions,
       clicks / n AS clicks, pos AS position, 0.0::DOUBLE AS ai_sessions
FROM spread
