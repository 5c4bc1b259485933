-- Companies (mail domains) behind leads and MQL records.
WITH {{shared_leads}}, {{shared_tracker}},
contacts AS (
  SELECT brand, domain, email, asset_type, received_at, 1 AS lead, 0 AS mql, false AS converted
  FROM typed_leads WHERE segment = 'Genuine' AND domain <> ''
  UNION ALL
  SELECT brand, split_part(email, '@', 2), email, NULL, NULL, 0, 1,
         coalesce(regexp_matches(lower(status), 'qualif|won|convert|closed'), false)
  FROM mqls
)
SELECT brand, domain, count(DISTINCT email) AS people, sum(lead)::BIGINT AS leads,
       coalesce(list_sort(list(DISTINCT asset_type) FILTER (WHERE asset_type IS NOT NULL)), []) AS asset_types,
       min(received_at) AS first_lead_at, max(received_at) AS last_lead_at,
       sum(mql)::BIGINT AS mqls, count(*) FILTER (WHERE converted) AS converted
FROM contacts c
WHERE NOT EXISTS (SELECT 1 FROM brands b WHERE b.brand = c.brand AND b.domain = c.domain)
GROUP BY brand, domain
