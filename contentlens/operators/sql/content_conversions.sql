-- Pages that readers saw before they converted, with equal shares of each conversion.
WITH {{shared_facts}},
views AS (
  SELECT brand, user_pseudo_id, path, category, min(event_timestamp) AS first_at
  FROM facts WHERE event_name = 'page_view' AND path IS NOT NULL AND user_pseudo_id IS NOT NULL GROUP BY ALL
),
conversions AS (
  SELECT row_number() OVER () AS id, brand, user_pseudo_id, event_timestamp AS at
  FROM facts WHERE event_name = 'form_submit' AND user_pseudo_id IS NOT NULL
),
links AS (
  SELECT v.brand, v.path, v.user_pseudo_id, 1.0::DOUBLE / count(*) OVER (PARTITION BY c.id) AS share
  FROM conversions c JOIN views v
    ON v.brand = c.brand AND v.user_pseudo_id = c.user_pseudo_id AND v.first_at <= c.at
),
assists AS (
  SELECT brand, path, count(DISTINCT user_pseudo_id) AS converted_readers, count(*) AS assisted, sum(share) AS credit
  FROM links GROUP BY ALL
)
SELECT v.brand, v.path, v.category, v.readers, coalesce(a.converted_readers, 0) AS converted_readers,
       coalesce(a.assisted, 0) AS assisted, coalesce(a.credit, 0.0) AS credit
FROM (SELECT brand, path, category, count(*) AS readers FROM views GROUP BY ALL) v
LEFT JOIN assists a ON a.brand = v.brand AND a.path = v.path
