-- Referring-domain and backlink counts of each top organic result.
WITH {{shared_seo}}
SELECT request_id, position::INTEGER AS position, url, referring_domains, backlinks FROM serp_backlinks
