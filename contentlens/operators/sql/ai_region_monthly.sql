-- Assistant sessions and form submissions per brand, region and month with attributed events.
WITH {{shared_facts}}
SELECT brand, region, month, sessions::BIGINT AS sessions, conversions::BIGINT AS conversions
FROM ai_region_months
