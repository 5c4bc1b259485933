-- URL-level search rows from 2026-01-01 with path, month and v2 region of the alpha-3 code.
SELECT brand, data_date, date_trunc('month', data_date)::DATE AS month, url,
       regexp_replace(regexp_replace(url, '^https?://[^/]+', ''), '[?#].*$', '') AS path,
       query, country,
       CASE WHEN country = 'usa' THEN 'USA'
            WHEN country IN ('are','sau','egy','qat','kwt','bhr','omn','jor','lbn','irq','mar',
                             'tun','dza','isr','pse','yem','lby','syr') THEN 'MENA'
            WHEN country IN ('gbr','deu','nld','irl','fra','esp','ita','pol','bel','swe','che',
                             'dnk','nor','aut','prt','fin','cze','rou','grc','hun','ukr','lva','ltu','est',
                             'lux','bgr','hrv','svk','svn','srb','isl') THEN 'Europe'
            ELSE 'RoW' END AS region,
       impressions, clicks, sum_position
FROM search_urls
WHERE data_date >= DATE '2026-01-01'
