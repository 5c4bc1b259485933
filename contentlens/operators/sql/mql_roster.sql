-- Every MQL record per brand: matched ones first, then by company (nulls last) and email.
WITH {{shared_leads}}, {{shared_tracker}}
SELECT brand,
       row_number() OVER (PARTITION BY brand ORDER BY matched_lead DESC, company ASC NULLS LAST, email)::INTEGER AS rank,
       email, name, company, status, owner, matched_lead
FROM mqls
