-- Per brand with MQL records: total, matched to an inbound lead, and converted by status.
WITH {{shared_leads}}, {{shared_tracker}}
SELECT brand, count(*)::BIGINT AS total, count(*) FILTER (WHERE matched_lead)::BIGINT AS matched,
       count(*) FILTER (WHERE contains(lower(status), 'qualif') OR contains(lower(status), 'won')
                          OR contains(lower(status), 'convert') OR contains(lower(status), 'closed'))::BIGINT AS converted
FROM mqls GROUP BY brand
