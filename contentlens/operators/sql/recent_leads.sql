-- The 200 latest genuine leads per brand, unknown receive times first.
WITH {{shared_leads}},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY brand ORDER BY received_at DESC NULLS FIRST, id) AS rank
  FROM leads WHERE segment = 'Genuine'
)
SELECT brand, rank::INTEGER AS rank, id, email, description, received_at FROM ranked WHERE rank <= 200
