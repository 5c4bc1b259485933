-- Genuine leads per brand and asset type, most first.
WITH {{shared_leads}},
counts AS (SELECT brand, asset_type, count(*) AS leads FROM typed_leads WHERE segment = 'Genuine' GROUP BY ALL)
SELECT brand, row_number() OVER (PARTITION BY brand ORDER BY leads DESC, asset_type)::INTEGER AS rank,
       asset_type, leads::BIGINT AS leads
FROM counts
