-- Sessions, views, clicks and assistant sessions in 2026-02-10..2026-04-20, daily when at most
-- 62 dates are observed, else monthly.
WITH {{shared_facts}},
ai AS (
  SELECT brand, region, event_date AS date,
         count(DISTINCT session) FILTER (WHERE assistant = 'ChatGPT') AS chatgpt,
         count(DISTINCT session) FILTER (WHERE assistant = 'Gemini') AS gemini,
         count(DISTINCT session) FILTER (WHERE assistant = 'Claude') AS claude,
         count(DISTINCT session) FILTER (WHERE assistant = 'Perplexity') AS perplexity,
         count(DISTINCT session) FILTER (WHERE assistant = 'Copilot') AS copilot
  FROM attributed GROUP BY ALL
),
reg AS (
  SELECT d.brand, d.region AS scope, d.date, d.sessions, d.views, d.clicks,
         coalesce(a.chatgpt, 0) AS chatgpt, coalesce(a.gemini, 0) AS gemini, coalesce(a.claude, 0) AS claude,
         coalesce(a.perplexity, 0) AS perplexity, coalesce(a.copilot, 0) AS copilot
  FROM daily d JOIN range_days r ON r.brand = d.brand AND r.date = d.date
  LEFT JOIN ai a ON a.brand = d.brand AND a.region = d.region AND a.date = d.date
),
scoped AS (
  SELECT * FROM reg
  UNION ALL
  SELECT brand, 'All', date, sum(sessions), sum(views), sum(clicks), sum(chatgpt), sum(gemini), sum(claude),
         sum(perplexity), sum(copilot)
  FROM reg GROUP BY brand, date
),
n AS (SELECT brand, count(*) AS n_days FROM range_days GROUP BY brand)
SELECT s.brand, s.scope,
       CASE WHEN n.n_days <= 62 THEN s.date ELSE date_trunc('month', s.date)::DATE END AS period,
       sum(sessions)::BIGINT AS sessions, sum(views)::BIGINT AS views, sum(clicks)::BIGINT AS clicks,
       sum(chatgpt)::BIGINT AS chatgpt, sum(gemini)::BIGINT AS gemini, sum(claude)::BIGINT AS claude,
       sum(perplexity)::BIGINT AS perplexity, sum(copilot)::BIGINT AS copilot
FROM scoped s JOIN n ON n.brand = s.brand
GROUP BY ALL
