-- v1 funnel for the months 2026-02 to 2026-05: sessions, leads, genuine leads, MQLs, matched MQLs.
WITH {{shared_facts}}, {{shared_leads}}, {{shared_tracker}},
sessions AS (
  SELECT brand, sum(n) AS value FROM (
    SELECT brand, country, month, count(DISTINCT session) AS n FROM facts
    WHERE month BETWEEN DATE '2026-02-01' AND DATE '2026-05-01' GROUP BY ALL)
  GROUP BY brand
),
in_range AS (
  SELECT * FROM leads WHERE received_at IS NOT NULL
    AND date_trunc('month', timezone('UTC', received_at))::DATE BETWEEN DATE '2026-02-01' AND DATE '2026-05-01'
),
stages AS (
  SELECT b.brand, 1 AS stage_no, 'sessions' AS stage, coalesce(s.value, 0) AS value
  FROM brands b LEFT JOIN sessions s ON s.brand = b.brand
  UNION ALL
  SELECT b.brand, 2, 'inbound_leads', (SELECT count(*) FROM in_range l WHERE l.brand = b.brand) FROM brands b
  UNION ALL
  SELECT b.brand, 3, 'genuine_leads',
         (SELECT count(*) FROM in_range l WHERE l.brand = b.brand AND l.segment = 'Genuine') FROM brands b
  UNION ALL
  SELECT b.brand, 4, 'mqls', (SELECT count(*) FROM mqls m WHERE m.brand = b.brand) FROM brands b
  UNION ALL
  SELECT b.brand, 5, 'matched_mqls', (SELECT count(*) FROM mqls m WHERE m.brand = b.brand AND m.matched_lead) FROM brands b
)
SELECT brand, stage_no::INTEGER AS stage_no, stage, value::BIGINT AS value FROM stages
