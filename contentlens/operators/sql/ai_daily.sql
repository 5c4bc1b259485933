-- Assistant sessions per brand, scope and daily-traffic date, one column per assistant.
WITH {{shared_facts}},
per AS (
  SELECT brand, region, event_date AS date,
         count(DISTINCT session) FILTER (WHERE assistant = 'ChatGPT') AS chatgpt,
         count(DISTINCT session) FILTER (WHERE assistant = 'Gemini') AS gemini,
         count(DISTINCT session) FILTER (WHERE assistant = 'Claude') AS claude,
         count(DISTINCT session) FILTER (WHERE assistant = 'Perplexity') AS perplexity,
         count(DISTINCT session) FILTER (WHERE assistant = 'Copilot') AS copilot,
         count(DISTINCT session) AS total
  FROM attributed GROUP BY ALL
),
reg AS (
  SELECT d.brand, d.region, d.date, coalesce(p.chatgpt, 0) AS chatgpt, coalesce(p.gemini, 0) AS gemini,
         coalesce(p.claude, 0) AS claude, coalesce(p.perplexity, 0) AS perplexity,
         coalesce(p.copilot, 0) AS copilot, coalesce(p.total, 0) AS total
  FROM daily d LEFT JOIN per p ON p.brand = d.brand AND p.region = d.region AND p.date = d.date
)
SELECT brand, region AS scope, date, chatgpt::BIGINT AS chatgpt, gemini::BIGINT AS gemini,
       claude::BIGINT AS claude, perplexity::BIGINT AS perplexity, copilot::BIGINT AS copilot,
       total::BIGINT AS total
FROM reg
UNION ALL
SELECT brand, 'All', date, sum(chatgpt)::BIGINT, sum(gemini)::BIGINT, sum(claude)::BIGINT,
       sum(perplexity)::BIGINT, sum(copilot)::BIGINT, sum(total)::BIGINT
FROM reg GROUP BY brand, date
