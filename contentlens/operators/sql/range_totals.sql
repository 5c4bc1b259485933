-- Scorecard sums per brand and scope over daily-traffic dates in 2026-02-10..2026-04-20.
WITH {{shared_facts}},
ai AS (
  SELECT brand, region, event_date AS date, count(DISTINCT session) AS total FROM attributed GROUP BY ALL
),
reg AS (
  SELECT d.brand, d.region AS scope,
         sum(d.sessions) FILTER (WHERE rd.date IS NOT NULL) AS sessions,
         sum(d.views) FILTER (WHERE rd.date IS NOT NULL) AS views,
         sum(d.clicks) FILTER (WHERE rd.date IS NOT NULL) AS clicks,
         sum(d.impressions) FILTER (WHERE rd.date IS NOT NULL) AS impressions,
         sum(d.conversions) FILTER (WHERE rd.date IS NOT NULL) AS conversions,
         sum(a.total) FILTER (WHERE rd.date IS NOT NULL) AS ai_sessions
  FROM daily d
  LEFT JOIN range_days rd ON rd.brand = d.brand AND rd.date = d.date
  LEFT JOIN ai a ON a.brand = d.brand AND a.region = d.region AND a.date = d.date
  GROUP BY d.brand, d.region
),
both_scopes AS (
  SELECT * FROM reg
  UNION ALL
  SELECT brand, 'All', sum(sessions), sum(views), sum(clicks), sum(impressions), sum(conversions), sum(ai_sessions)
  FROM reg GROUP BY brand
)
SELECT brand, scope, coalesce(sessions, 0)::BIGINT AS sessions, coalesce(views, 0)::BIGINT AS views,
       coalesce(clicks, 0)::BIGINT AS clicks, coalesce(impressions, 0)::BIGINT AS impressions,
       coalesce(conversions, 0)::BIGINT AS conversions, coalesce(ai_sessions, 0)::BIGINT AS ai_sessions
FROM both_scopes
