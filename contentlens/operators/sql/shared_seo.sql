-- Shared common table expressions: stored vendor responses unwrapped into result items
-- (or one error row per failed response), and the organic top results per keyword request.
seo_scored AS (
  SELECT endpoint, request_key, fetched_at, body, valid,
         CASE WHEN valid THEN TRY_CAST(json_extract_string(body, '$.status_code') AS INTEGER) END AS env_status,
         CASE WHEN valid THEN json_extract_string(body, '$.status_message') END AS env_message,
         CASE WHEN valid AND json_type(json_extract(body, '$.tasks[0]')) IS DISTINCT FROM 'NULL'
              THEN json_extract(body, '$.tasks[0]') END AS task
  FROM (SELECT *, coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS valid FROM seo_responses)
),
seo_chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY endpoint, request_key ORDER BY ok DESC, fetched_at DESC) AS pick
    FROM (
      SELECT *, coalesce(valid AND env_status = 20000
                         AND (task IS NULL OR TRY_CAST(json_extract_string(task, '$.status_code') AS INTEGER) = 20000),
                         false) AS ok
      FROM seo_scored))
  WHERE pick = 1
),
seo_item_json AS (
  SELECT endpoint, request_key, items, unnest(range(json_array_length(items)::BIGINT)) AS i
  FROM (SELECT endpoint, request_key, json_extract(task, '$.result[0].items') AS items FROM seo_chosen
        WHERE ok AND json_type(json_extract(task, '$.result[0].items')) = 'ARRAY')
),
seo_items AS (
  SELECT endpoint, request_key, item_no, NULL::VARCHAR AS error,
         json_extract_string(item, '$.type') AS type,
         TRY_CAST(json_extract_string(item, '$.rank_group') AS INTEGER) AS rank_group,
         json_extract_string(item, '$.title') AS title, json_extract_string(item, '$.url') AS url,
         json_extract_string(item, '$.domain') AS domain, json_extract_string(item, '$.description') AS description,
         json_extract_string(item, '$.keyword') AS keyword,
         TRY_CAST(json_extract_string(item, '$.keyword_difficulty') AS INTEGER) AS keyword_difficulty,
         TRY_CAST(json_extract_string(item, '$.keyword_info.search_volume') AS BIGINT) AS search_volume,
         json_extract_string(item, '$.target') AS target,
         TRY_CAST(json_extract_string(item, '$.referring_domains') AS BIGINT) AS referring_domains,
         TRY_CAST(json_extract_string(item, '$.backlinks') AS BIGINT) AS backlinks,
         TRY_CAST(json_extract_string(item, '$.rank') AS INTEGER) AS rank,
         json_extract_string(item, '$.first_seen') AS first_seen,
         TRY_CAST(json_extract_string(item, '$.is_lost') AS BOOLEAN) AS is_lost
  FROM (SELECT endpoint, request_key, (i + 1)::INTEGER AS item_no, json_extract(items, '$[' || i || ']') AS item
        FROM seo_item_json)
  UNION ALL
  SELECT endpoint, request_key, NULL::INTEGER,
         CASE WHEN NOT valid THEN 'unparseable'
              WHEN env_status IS DISTINCT FROM 20000 THEN env_message
              ELSE json_extract_string(task, '$.status_message') END,
         NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM seo_chosen WHERE NOT ok
),
active_requests AS (
  SELECT * FROM keyword_requests
  WHERE regexp_replace(coalesce(keyword, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
),
serp_top AS (
  SELECT * FROM (
    SELECT i.request_key AS request_id, row_number() OVER (PARTITION BY i.request_key ORDER BY i.item_no) AS position,
           i.rank_group AS rank, i.title, i.url, i.domain, i.description
    FROM seo_items i
    WHERE i.endpoint = 'serp/organic' AND i.type = 'organic' AND i.item_no IS NOT NULL
      AND i.request_key IN (SELECT request_id FROM active_requests))
  WHERE position <= 10
),
serp_backlinks AS (
  SELECT s.request_id, s.position, s.url, b.referring_domains, b.backlinks
  FROM serp_top s LEFT JOIN (
    SELECT request_key, target, arg_min(referring_domains, item_no) AS referring_domains,
           arg_min(backlinks, item_no) AS backlinks
    FROM seo_items WHERE endpoint = 'backlinks/bulk_referring_domains' AND item_no IS NOT NULL GROUP BY ALL) b
    ON b.request_key = s.request_id AND b.target = s.url
)
