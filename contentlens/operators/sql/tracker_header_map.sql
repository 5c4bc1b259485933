-- Each tracker sheet's header row and the column of every field that resolves; an error row otherwise.
WITH {{shared_tracker}}
SELECT brand, sheet_id, header_row::INTEGER AS header_row, field, column_index::INTEGER AS column_index
FROM header_fields
UNION ALL
SELECT brand, sheet_id, NULL::INTEGER, 'error', NULL::INTEGER FROM header_rows WHERE header_row IS NULL
