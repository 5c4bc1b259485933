-- First ten organic results of each non-blank keyword request, in response order.
WITH {{shared_seo}}
SELECT request_id, position::INTEGER AS position, rank, title, url, domain, description FROM serp_top
