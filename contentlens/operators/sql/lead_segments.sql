-- Count and share of Genuine, Internal and Spam leads per inbound brand.
WITH {{shared_leads}},
counts AS (
  SELECT b.brand, s.segment, count(l.id) AS leads
  FROM brands b CROSS JOIN (SELECT unnest(['Genuine', 'Internal', 'Spam']) AS segment) s
  LEFT JOIN leads l ON l.brand = b.brand AND l.segment = s.segment
  WHERE b.inbound GROUP BY ALL
)
SELECT brand, segment, leads::BIGINT AS leads,
       coalesce(leads::DOUBLE / nullif(sum(leads) OVER (PARTITION BY brand), 0), 0.0) AS share
FROM counts
