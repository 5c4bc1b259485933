-- Per loader feed: latest run, its status, rows and message, last success and staleness at 2026-07-01 UTC.
WITH last AS (
  SELECT feed, max(ts) AS last_run_at, max(ts) FILTER (WHERE status = 'ok') AS last_ok_at FROM load_log GROUP BY feed
),
latest AS (
  SELECT l.feed, max((g.status, g.rows_written, g.message)) AS r
  FROM last l JOIN load_log g ON g.feed = l.feed AND g.ts = l.last_run_at GROUP BY l.feed
)
SELECT l.feed, l.last_run_at, t.r[1] AS status, t.r[2] AS rows_written, t.r[3] AS message, l.last_ok_at,
       l.last_ok_at IS NULL OR l.last_ok_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 30 HOUR AS stale
FROM last l JOIN latest t USING (feed)
