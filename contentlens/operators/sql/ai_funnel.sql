-- Per brand with events: assistant sessions, form submissions and the contact-page lead signal.
WITH {{shared_facts}},
totals AS (
  SELECT brand, sum(sessions) AS sessions, sum(conversions) AS conversions FROM ai_region_months GROUP BY brand
),
per_path AS (
  SELECT brand, path, count(DISTINCT session) AS sessions,
         count(*) FILTER (WHERE event_name = 'form_submit') AS conversions
  FROM attributed GROUP BY ALL
),
top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY brand ORDER BY sessions DESC, path ASC NULLS FIRST) AS rank
    FROM per_path) WHERE rank <= 15
),
contact AS (
  SELECT brand, arg_min(conversions, rank) AS lead_signal FROM top WHERE contains(path, 'contact') GROUP BY brand
)
SELECT b.brand, coalesce(t.sessions, 0)::BIGINT AS sessions, coalesce(t.conversions, 0)::BIGINT AS conversions,
       coalesce(c.lead_signal, 0)::BIGINT AS lead_signal,
       coalesce(t.conversions, 0)::DOUBLE / nullif(coalesce(t.sessions, 0), 0) AS conversion_rate,
       coalesce(c.lead_signal, 0)::DOUBLE / nullif(coalesce(t.sessions, 0), 0) AS lead_rate
FROM (SELECT DISTINCT brand FROM facts) b
LEFT JOIN totals t ON t.brand = b.brand LEFT JOIN contact c ON c.brand = b.brand
