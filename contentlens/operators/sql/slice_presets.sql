-- Each daily-traffic date of a brand tagged with the preset ranges it falls in.
WITH {{shared_facts}},
days AS (
  SELECT brand, date, row_number() OVER (PARTITION BY brand ORDER BY date DESC) AS recency
  FROM (SELECT DISTINCT brand, date FROM daily)
),
latest AS (SELECT brand, max(month) AS latest_month FROM axis GROUP BY brand)
SELECT brand, date, 'full' AS preset FROM days
UNION ALL SELECT brand, date, 'last_30' FROM days WHERE recency <= 30
UNION ALL SELECT brand, date, 'last_7' FROM days WHERE recency <= 7
UNION ALL SELECT d.brand, d.date, 'month_to_date' FROM days d JOIN latest l ON l.brand = d.brand
  WHERE d.date >= l.latest_month
