-- Shared common table expressions: tracker sheets, their header rows and field columns,
-- and one MQL record per brand and email matched against the inbound leads.
sheets AS (SELECT DISTINCT ON (brand, sheet_id) brand, sheet_id, "values" AS v FROM tracker_export),
sheet_rows AS (
  SELECT brand, sheet_id, v, unnest(range(len(v))) AS row_no FROM sheets
),
header_rows AS (
  SELECT s.brand, s.sheet_id, min(r.row_no) AS header_row
  FROM sheets s LEFT JOIN sheet_rows r
    ON r.brand = s.brand AND r.sheet_id = s.sheet_id AND r.row_no < 6
   AND len(list_filter(r.v[r.row_no + 1], lambda c: contains(lower(regexp_replace(c, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'email'))) > 0
  GROUP BY ALL
),
header_cells AS (
  SELECT h.brand, h.sheet_id, h.header_row, unnest(range(len(s.v[h.header_row + 1]))) AS col_no,
         unnest(s.v[h.header_row + 1]) AS cell
  FROM header_rows h JOIN sheets s ON s.brand = h.brand AND s.sheet_id = h.sheet_id
  WHERE h.header_row IS NOT NULL
),
aliases(field, alias_no, alias) AS (VALUES
  ('email', 1, 'email'),
  ('name', 1, 'name'), ('name', 2, 'full name'), ('name', 3, 'contact'),
  ('company', 1, 'company'), ('company', 2, 'account'), ('company', 3, 'organization'),
  ('status', 1, 'status'), ('status', 2, 'stage'), ('status', 3, 'disposition'),
  ('owner', 1, 'owner'), ('owner', 2, 'sdr'), ('owner', 3, 'rep'), ('owner', 4, 'assigned')
),
header_fields AS (
  SELECT c.brand, c.sheet_id, c.header_row, a.field, arg_min(c.col_no, a.alias_no * 100000 + c.col_no) AS column_index
  FROM header_cells c JOIN aliases a
    ON contains(lower(regexp_replace(c.cell, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), a.alias)
  GROUP BY ALL
),
field_columns AS (
  SELECT brand, sheet_id, header_row,
         any_value(column_index) FILTER (WHERE field = 'email') AS email_col,
         any_value(column_index) FILTER (WHERE field = 'name') AS name_col,
         any_value(column_index) FILTER (WHERE field = 'company') AS company_col,
         any_value(column_index) FILTER (WHERE field = 'status') AS status_col,
         any_value(column_index) FILTER (WHERE field = 'owner') AS owner_col
  FROM header_fields GROUP BY ALL
),
record_rows AS (
  SELECT f.*, r.row_no, r.v[r.row_no + 1] AS cells
  FROM field_columns f JOIN sheet_rows r ON r.brand = f.brand AND r.sheet_id = f.sheet_id
  WHERE r.row_no > f.header_row
),
records AS (
  SELECT brand, sheet_id, row_no,
         lower(regexp_extract_all(coalesce(nullif(regexp_replace(cells[email_col + 1], '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), ''),
                                  '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')[-1]) AS email,
         nullif(regexp_replace(cells[name_col + 1], '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS name,
         nullif(regexp_replace(cells[company_col + 1], '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS company,
         nullif(regexp_replace(cells[status_col + 1], '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS status,
         nullif(regexp_replace(cells[owner_col + 1], '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS owner
  FROM record_rows
),
mqls AS (
  SELECT r.brand, r.email, r.name, r.company, r.status, r.owner,
         EXISTS (SELECT 1 FROM leads l WHERE l.brand = r.brand AND l.email = r.email) AS matched_lead
  FROM (
    SELECT *, row_number() OVER (PARTITION BY brand, email ORDER BY sheet_id DESC, row_no DESC) AS k
    FROM records WHERE email IS NOT NULL) r
  WHERE r.k = 1
)
