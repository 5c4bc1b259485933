-- v1 assistant referrals: per brand, exact referrer host, path and month, summed per assistant.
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
)
SELECT brand, assistant, path, month, sum(sessions)::BIGINT AS sessions, sum(users)::BIGINT AS users
FROM per_host GROUP BY brand, assistant, path, month
