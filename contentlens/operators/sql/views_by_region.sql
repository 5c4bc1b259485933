-- Monthly page views per brand with one column per region.
WITH {{shared_facts}}
SELECT brand, month,
       sum(views) FILTER (WHERE region = 'USA')::BIGINT AS views_usa,
       sum(views) FILTER (WHERE region = 'MENA')::BIGINT AS views_mena,
       sum(views) FILTER (WHERE region = 'Europe')::BIGINT AS views_europe,
       sum(views) FILTER (WHERE region = 'RoW')::BIGINT AS views_row
FROM monthly GROUP BY brand, month
