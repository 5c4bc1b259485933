-- Stored model answers parsed into a summary and five recommendation lists, or a note and the raw start.
WITH staged AS (
  SELECT request_id, text, regexp_extract(text, '(?s)\{.*\}', 0) AS span FROM gap_reviews
),
checked AS (
  SELECT *, coalesce(span <> '' AND json_valid(span) AND try(json_type(span)) = 'OBJECT', false) AS valid FROM staged
),
guarded AS (SELECT *, CASE WHEN valid THEN span END AS good FROM checked)
SELECT request_id,
       CASE WHEN valid THEN try(json_extract_string(good, '$.summary')) END AS summary,
       CASE WHEN valid THEN try(json_extract(good, '$.missing_topics')::VARCHAR[]) END AS missing_topics,
       CASE WHEN valid THEN try(json_extract(good, '$.missing_entities')::VARCHAR[]) END AS missing_entities,
       CASE WHEN valid THEN try(json_extract(good, '$.missing_faqs')::VARCHAR[]) END AS missing_faqs,
       CASE WHEN valid THEN try(json_extract(good, '$.structure_recommendations')::VARCHAR[]) END AS structure_recommendations,
       CASE WHEN valid THEN try(json_extract(good, '$.priority_actions')::VARCHAR[]) END AS priority_actions,
       CASE WHEN NOT valid THEN 'Could not parse model output' END AS note,
       CASE WHEN NOT valid THEN substr(text, 1, 500) END AS raw
FROM guarded
