-- Queries shown with several pages of one brand, and how the impressions are split.
WITH {{shared_facts}},
pages AS (
  SELECT brand, query, path, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks, sum(sum_position) AS position_sum
  FROM search WHERE query <> '' AND path IS NOT NULL GROUP BY ALL
),
queries AS (
  SELECT brand, query, count(*) AS page_count, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
         list({'path': path, 'impressions': impressions, 'clicks': clicks,
               'position': CASE WHEN impressions > 0 THEN position_sum::DOUBLE / impressions + 1 END}
              ORDER BY clicks DESC, impressions DESC, path) AS pages
  FROM pages GROUP BY ALL HAVING count(*) > 1
)
SELECT brand, query, page_count, impressions, clicks,
       CASE WHEN impressions > 0 THEN pages[1].impressions::DOUBLE / impressions END AS lead_share, pages
FROM queries
