-- Every page with events, per region, over every axis month with its event and search measures.
WITH {{shared_facts}}
SELECT brand, region, category, path, month, title, views::BIGINT AS views, sessions::BIGINT AS sessions,
       engaged::BIGINT AS engaged, impressions::BIGINT AS impressions, clicks::BIGINT AS clicks,
       position_sum::BIGINT AS position_sum
FROM page_months
