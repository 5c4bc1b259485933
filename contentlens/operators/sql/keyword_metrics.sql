-- Difficulty and search volume of every non-blank keyword request.
WITH {{shared_seo}},
kd AS (
  SELECT request_key, arg_min(keyword_difficulty, item_no) AS keyword_difficulty FROM seo_items
  WHERE endpoint = 'keyword_difficulty' AND item_no IS NOT NULL GROUP BY ALL
),
vol AS (
  SELECT request_key, arg_min(search_volume, item_no) AS search_volume FROM seo_items
  WHERE endpoint = 'search_volume' AND item_no IS NOT NULL GROUP BY ALL
)
SELECT r.request_id, r.brand, r.keyword, kd.keyword_difficulty, vol.search_volume,
       kd.keyword_difficulty IS NOT NULL AS kd_available
FROM active_requests r LEFT JOIN kd ON kd.request_key = r.request_id LEFT JOIN vol ON vol.request_key = r.request_id
