-- Brand-wide monthly sums of the regional monthly traffic, with assistant sessions.
WITH {{shared_facts}},
ai AS (SELECT brand, month, sum(sessions) AS ai_sessions FROM ai_region_months GROUP BY ALL)
SELECT m.brand, m.month, sum(m.sessions)::BIGINT AS sessions, sum(m.views)::BIGINT AS views,
       sum(m.clicks)::BIGINT AS clicks, sum(m.impressions)::BIGINT AS impressions,
       sum(m.conversions)::BIGINT AS conversions, coalesce(any_value(a.ai_sessions), 0)::BIGINT AS ai_sessions
FROM monthly m LEFT JOIN ai a ON a.brand = m.brand AND a.month = m.month
GROUP BY m.brand, m.month
