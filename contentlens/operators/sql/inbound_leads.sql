-- Form-notification mail of inbound brands parsed into leads.
WITH {{shared_leads}}
SELECT brand, id, email, description, segment, domain, received_at, raw_subject FROM leads
