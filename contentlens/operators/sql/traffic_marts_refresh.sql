-- Row counts of the five stored market marts after a refresh.
WITH {{shared_facts}},
per_country AS (SELECT DISTINCT brand, country, month FROM facts),
regional_traffic AS (
  SELECT DISTINCT c.brand, coalesce(mm.market, 'Other') AS market, c.month
  FROM per_country c
  LEFT JOIN market_map mm ON mm.country = regexp_replace(c.country, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
),
categories AS (SELECT DISTINCT brand, market, category FROM market_pages),
top_pages AS (
  SELECT DISTINCT brand, market, category, path FROM (
    SELECT *, row_number() OVER (PARTITION BY brand, market, category
                                 ORDER BY sessions DESC, country ASC NULLS FIRST, path ASC NULLS FIRST) AS rk
    FROM market_pages) WHERE rk <= 50
),
hosts(host) AS (VALUES ('chatgpt.com'), ('chat.openai.com'), ('openai.com'), ('perplexity.ai'),
                       ('gemini.google.com'), ('bard.google.com'), ('claude.ai'), ('copilot.microsoft.com')),
referrals AS (
  SELECT DISTINCT f.brand,
         CASE WHEN f.source IN ('chatgpt.com', 'chat.openai.com', 'openai.com') THEN 'ChatGPT'
              WHEN f.source = 'perplexity.ai' THEN 'Perplexity'
              WHEN f.source IN ('gemini.google.com', 'bard.google.com') THEN 'Gemini'
              WHEN f.source = 'claude.ai' THEN 'Claude' ELSE 'Copilot' END AS assistant,
         f.path, f.month
  FROM facts f JOIN hosts h ON h.host = f.source WHERE f.path IS NOT NULL AND f.path <> ''
),
content_gap AS (
  SELECT brand, query FROM (
    SELECT brand, query, row_number() OVER (PARTITION BY brand ORDER BY sum(impressions) DESC, query) AS rn
    FROM search WHERE query IS NOT NULL AND query <> '' GROUP BY brand, query HAVING sum(impressions) >= 50)
  WHERE rn <= 500
)
SELECT 'regional_traffic' AS mart, (SELECT count(*) FROM regional_traffic)::BIGINT AS rows_written
UNION ALL SELECT 'categories', (SELECT count(*) FROM categories)::BIGINT
UNION ALL SELECT 'top_pages', (SELECT count(*) FROM top_pages)::BIGINT
UNION ALL SELECT 'llm_referrals', (SELECT count(*) FROM referrals)::BIGINT
UNION ALL SELECT 'content_gap', (SELECT count(*) FROM content_gap)::BIGINT
