-- Monthly regional traffic prorated to 2026-02-10..2026-04-20 by observed days per month.
WITH {{shared_facts}}
SELECT m.brand, m.region,
       coalesce(sum(m.sessions * w.weight), 0.0) AS sessions, coalesce(sum(m.users * w.weight), 0.0) AS users,
       coalesce(sum(m.views * w.weight), 0.0) AS views, coalesce(sum(m.engaged * w.weight), 0.0) AS engaged,
       coalesce(sum(m.conversions * w.weight), 0.0) AS conversions,
       coalesce(sum(m.impressions * w.weight), 0.0) AS impressions,
       coalesce(sum(m.clicks * w.weight), 0.0) AS clicks,
       coalesce(sum(m.position_sum * w.weight), 0.0) AS position_sum
FROM monthly m LEFT JOIN month_weights w ON w.brand = m.brand AND w.month = m.month
GROUP BY m.brand, m.region
