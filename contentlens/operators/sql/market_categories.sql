-- v1 category mart: summed country-level sessions and users and distinct paths per market and category.
WITH {{shared_facts}}
SELECT brand, market, category, sum(sessions)::BIGINT AS sessions, sum(users)::BIGINT AS users,
       0::BIGINT AS conversions, count(DISTINCT path)::BIGINT AS pages
FROM market_pages GROUP BY brand, market, category
