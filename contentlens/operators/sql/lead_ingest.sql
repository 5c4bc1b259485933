-- The lead table after streaming every file of the mailbox export: the parsed leads, one per message id.
WITH {{shared_leads}}
SELECT brand, id, email, description, segment, domain, received_at, raw_subject FROM leads
