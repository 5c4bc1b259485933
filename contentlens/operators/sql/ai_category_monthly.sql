-- Assistant sessions and form submissions per brand, region, category and month.
WITH {{shared_facts}}
SELECT brand, region, category, month, count(DISTINCT session)::BIGINT AS sessions,
       count(*) FILTER (WHERE event_name = 'form_submit')::BIGINT AS conversions
FROM attributed GROUP BY brand, region, category, month
