-- Region scorecard over daily-traffic dates in 2026-02-10..2026-04-20.
WITH {{shared_facts}},
sums AS (
  SELECT d.brand, d.region,
         coalesce(sum(d.sessions) FILTER (WHERE rd.date IS NOT NULL), 0) AS sessions,
         coalesce(sum(d.users) FILTER (WHERE rd.date IS NOT NULL), 0) AS users,
         coalesce(sum(d.views) FILTER (WHERE rd.date IS NOT NULL), 0) AS views,
         coalesce(sum(d.impressions) FILTER (WHERE rd.date IS NOT NULL), 0) AS impressions,
         coalesce(sum(d.clicks) FILTER (WHERE rd.date IS NOT NULL), 0) AS clicks,
         coalesce(sum(d.conversions) FILTER (WHERE rd.date IS NOT NULL), 0) AS conversions,
         coalesce(sum(d.engaged) FILTER (WHERE rd.date IS NOT NULL), 0) AS engaged,
         coalesce(sum(d.impressions * d.position) FILTER (WHERE rd.date IS NOT NULL), 0) AS weighted
  FROM daily d LEFT JOIN range_days rd ON rd.brand = d.brand AND rd.date = d.date
  GROUP BY d.brand, d.region
)
SELECT brand, region, sessions::BIGINT AS sessions, users::BIGINT AS users, views::BIGINT AS views,
       impressions::BIGINT AS impressions, clicks::BIGINT AS clicks, conversions::BIGINT AS conversions,
       coalesce(clicks::DOUBLE / nullif(impressions, 0), 0.0) AS ctr,
       coalesce(engaged::DOUBLE / nullif(sessions, 0), 0.0) AS engagement,
       coalesce(weighted::DOUBLE / nullif(impressions, 0), 0.0) AS position
FROM sums
