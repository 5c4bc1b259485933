-- Months (first day) with at least one web event on or after 2026-01-01, per brand.
SELECT DISTINCT brand, date_trunc('month', strptime(event_date, '%Y%m%d'))::DATE AS month
FROM web_events
WHERE event_date >= '20260101'
