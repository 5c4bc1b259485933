-- Conversions per session per brand and scope, with brand-wide genuine leads per month and MQL count.
WITH {{shared_facts}}, {{shared_leads}}, {{shared_tracker}},
regional AS (SELECT brand, region AS scope, sum(sessions) AS s, sum(conversions) AS c FROM monthly GROUP BY ALL),
scoped AS (SELECT * FROM regional UNION ALL SELECT brand, 'All', sum(s), sum(c) FROM regional GROUP BY brand),
lead_side AS (
  SELECT b.brand,
         coalesce(round_even((SELECT count(*) FROM leads l WHERE l.brand = b.brand AND l.segment = 'Genuine')::DOUBLE
                   / nullif((SELECT count(*) FROM axis a WHERE a.brand = b.brand), 0) * 10, 0) / 10, 0.0) AS leads_per_month,
         (SELECT count(*) FROM mqls m WHERE m.brand = b.brand) AS mqls
  FROM brands b WHERE b.inbound
)
SELECT s.brand, s.scope, coalesce(round_even(s.c::DOUBLE / nullif(s.s, 0) * 10000, 0) / 10000, 0.0) AS conversion_rate,
       coalesce(l.leads_per_month, 0.0) AS leads_per_month, coalesce(l.mqls, 0)::BIGINT AS mqls
FROM scoped s LEFT JOIN lead_side l ON l.brand = s.brand
