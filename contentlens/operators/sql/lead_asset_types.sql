-- Each inbound lead with the asset type named by keywords in its description.
WITH {{shared_leads}}
SELECT brand, id, description, segment, asset_type FROM typed_leads
