-- Genuine and total leads per brand and UTC month of receipt.
WITH {{shared_leads}}
SELECT brand, date_trunc('month', timezone('UTC', received_at))::DATE AS month,
       count(*) FILTER (WHERE segment = 'Genuine')::BIGINT AS genuine, count(*)::BIGINT AS total
FROM leads WHERE received_at IS NOT NULL GROUP BY ALL
