-- The 30 strongest live referring domains of each of the first two results per request.
WITH {{shared_seo}},
comps AS (
  SELECT request_id, url AS competitor, domain AS competitor_domain, request_id || '|' || url AS key
  FROM serp_top WHERE position <= 2 AND url IS NOT NULL
),
ranked AS (
  SELECT c.request_id, c.competitor, c.competitor_domain, i.domain, i.rank, i.backlinks, i.first_seen,
         row_number() OVER (PARTITION BY c.request_id, c.competitor ORDER BY i.rank DESC NULLS LAST, i.domain ASC NULLS FIRST) AS n
  FROM comps c JOIN seo_items i ON i.request_key = c.key
  WHERE i.endpoint = 'backlinks/referring_domains' AND i.item_no IS NOT NULL AND NOT coalesce(i.is_lost, false)
)
SELECT request_id, competitor, competitor_domain, n::INTEGER AS position, domain, rank, backlinks, first_seen
FROM ranked WHERE n <= 30
