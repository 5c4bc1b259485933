-- Upper median of the referring-domain counts of each request's top results.
WITH {{shared_seo}},
vals AS (
  SELECT request_id, list_sort(list(referring_domains)) AS v FROM serp_backlinks
  WHERE referring_domains IS NOT NULL GROUP BY ALL
)
SELECT r.request_id, v.v[len(v.v) // 2 + 1]::BIGINT AS backlinks_needed
FROM active_requests r LEFT JOIN vals v ON v.request_id = r.request_id
