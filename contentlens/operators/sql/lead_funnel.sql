-- Six funnel stages per brand, from sessions to converted MQLs, with pass-through rates.
WITH {{shared_facts}}, {{shared_leads}}, {{shared_tracker}},
traffic AS (SELECT brand, sum(sessions) AS sessions, sum(conversions) AS form_submits FROM monthly GROUP BY brand),
lead_counts AS (
  SELECT brand, count(*) AS submissions, count(*) FILTER (WHERE segment = 'Genuine') AS genuine FROM leads GROUP BY brand
),
mql_counts AS (
  SELECT brand, count(*) AS mqls,
         count(*) FILTER (WHERE contains(lower(status), 'qualif') OR contains(lower(status), 'won')
                            OR contains(lower(status), 'convert') OR contains(lower(status), 'closed')) AS converted
  FROM mqls GROUP BY brand
),
stages AS (
  SELECT b.brand, 1 AS stage_no, 'sessions' AS stage, coalesce(t.sessions, 0) AS value
  FROM brands b LEFT JOIN traffic t ON t.brand = b.brand
  UNION ALL
  SELECT b.brand, 2, 'form_submits', coalesce(t.form_submits, 0) FROM brands b LEFT JOIN traffic t ON t.brand = b.brand
  UNION ALL
  SELECT b.brand, 3, 'submissions', coalesce(l.submissions, 0)
  FROM brands b LEFT JOIN lead_counts l ON l.brand = b.brand WHERE b.inbound
  UNION ALL
  SELECT b.brand, 4, 'genuine_leads', coalesce(l.genuine, 0)
  FROM brands b LEFT JOIN lead_counts l ON l.brand = b.brand WHERE b.inbound
  UNION ALL
  SELECT b.brand, 5, 'mqls', coalesce(m.mqls, 0) FROM brands b LEFT JOIN mql_counts m ON m.brand = b.brand WHERE b.inbound
  UNION ALL
  SELECT b.brand, 6, 'converted', coalesce(m.converted, 0)
  FROM brands b LEFT JOIN mql_counts m ON m.brand = b.brand WHERE b.inbound
)
SELECT brand, stage_no::INTEGER AS stage_no, stage, value::BIGINT AS value,
       CASE WHEN stage_no = 1 THEN NULL
            ELSE value::DOUBLE / nullif(lag(value) OVER (PARTITION BY brand ORDER BY stage_no), 0) END AS rate
FROM stages
