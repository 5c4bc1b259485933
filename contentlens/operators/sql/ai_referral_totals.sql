-- v1 assistant referral totals per brand and assistant, ranked by sessions.
WITH {{shared_facts}},
hosts(host, assistant) AS (VALUES
  ('chatgpt.com', 'ChatGPT'), ('chat.openai.com', 'ChatGPT'), ('openai.com', 'ChatGPT'),
  ('perplexity.ai', 'Perplexity'), ('gemini.google.com', 'Gemini'), ('bard.google.com', 'Gemini'),
  ('claude.ai', 'Claude'), ('copilot.microsoft.com', 'Copilot')
),
per_host AS (
  SELECT f.brand, h.assistant, f.source, f.path, f.month, count(DISTINCT f.session) AS sessions,
         count(DISTINCT f.user_pseudo_id) AS users
  FROM facts f JOIN hosts h ON h.host = f.source
  WHERE f.path IS NOT NULL AND f.path <> ''
  GROUP BY ALL
),
totals AS (SELECT brand, assistant, sum(sessions) AS sessions, sum(users) AS users FROM per_host GROUP BY ALL)
SELECT brand, row_number() OVER (PARTITION BY brand ORDER BY sessions DESC, assistant)::INTEGER AS rank,
       assistant, sessions::BIGINT AS sessions, users::BIGINT AS users
FROM totals
