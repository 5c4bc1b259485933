-- v1 regional mart: counts per country summed into markets per brand and month,
-- with the month's site-wide search totals repeated on every market.
WITH {{shared_facts}},
per_country AS (
  SELECT brand, country, month, count(DISTINCT session) AS sessions, count(DISTINCT user_pseudo_id) AS users,
         count(*) FILTER (WHERE event_name IN ('generate_lead', 'form_submit', 'contact')) AS conversions
  FROM facts GROUP BY brand, country, month
),
per_market AS (
  SELECT c.brand, coalesce(mm.market, 'Other') AS market, c.month, sum(c.sessions) AS sessions,
         sum(c.users) AS users, sum(c.conversions) AS conversions
  FROM per_country c
  LEFT JOIN market_map mm ON mm.country = regexp_replace(c.country, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
  GROUP BY ALL
),
srch AS (
  SELECT brand, month, sum(impressions) AS impressions, sum(clicks) AS clicks, sum(sum_top_position) AS ps
  FROM site GROUP BY brand, month
)
SELECT p.brand, p.market, p.month, p.sessions::BIGINT AS sessions, p.users::BIGINT AS users,
       0::BIGINT AS engaged_sessions, p.conversions::BIGINT AS conversions,
       coalesce(s.impressions, 0)::BIGINT AS impressions, coalesce(s.clicks, 0)::BIGINT AS clicks,
       coalesce(round_even((s.ps::DOUBLE / nullif(s.impressions, 0) + 1) * 100, 0) / 100, 0) AS avg_position
FROM per_market p LEFT JOIN srch s ON s.brand = p.brand AND s.month = p.month
