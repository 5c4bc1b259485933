-- Mean organic sessions over the last three axis months per brand and scope, rounded half even.
WITH {{shared_facts}},
scoped AS (
  SELECT brand, region AS scope, month, sessions FROM organic_months
  UNION ALL
  SELECT brand, 'All', month, sum(sessions) FROM organic_months GROUP BY brand, month
),
recent AS (
  SELECT brand, month FROM (
    SELECT brand, month, row_number() OVER (PARTITION BY brand ORDER BY month DESC) AS age FROM axis)
  WHERE age <= 3
)
SELECT s.brand, s.scope, round_even(avg(s.sessions), 0)::BIGINT AS baseline
FROM scoped s JOIN recent r ON r.brand = s.brand AND r.month = s.month
GROUP BY s.brand, s.scope
