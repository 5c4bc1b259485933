-- v1 page rows: page-view sessions, users and title per brand, country and page, with
-- market, v1 category and worldwide search figures of the same query-keeping path.
WITH {{shared_facts}}
SELECT brand, country, market, category, path, title, sessions, users, clicks, impressions, avg_position
FROM market_pages
