-- One row per result item of the response used for each endpoint and request key, or one error row.
WITH {{shared_seo}}
SELECT endpoint, request_key, item_no, error, type, rank_group, title, url, domain, description, keyword,
       keyword_difficulty, search_volume, target, referring_domains, backlinks, rank, first_seen, is_lost
FROM seo_items
