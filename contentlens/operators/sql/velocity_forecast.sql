-- Actual organic months followed by three planned points per brand, scope and scenario.
WITH {{shared_facts}}, {{shared_planning}},
months AS (SELECT brand, month, row_number() OVER (PARTITION BY brand ORDER BY month) AS seq FROM axis),
n AS (SELECT brand, count(*) AS n_months FROM axis GROUP BY brand)
SELECT p.brand, p.scope, p.scenario, m.seq::INTEGER AS seq, 'actual' AS kind, m.month, o.sessions::BIGINT AS sessions
FROM plans p JOIN organic_scoped o ON o.brand = p.brand AND o.scope = p.scope
JOIN months m ON m.brand = o.brand AND m.month = o.month
UNION ALL
SELECT p.brand, p.scope, p.scenario, (n.n_months + 1)::INTEGER, 'plan', NULL::DATE,
       floor(1.04 * p.baseline::DOUBLE + 0.5)::BIGINT
FROM plans p JOIN n ON n.brand = p.brand
UNION ALL
SELECT p.brand, p.scope, p.scenario, (n.n_months + 2)::INTEGER, 'plan', NULL::DATE, (p.baseline + p.lift)::BIGINT
FROM plans p JOIN n ON n.brand = p.brand
UNION ALL
SELECT p.brand, p.scope, p.scenario, (n.n_months + 3)::INTEGER, 'plan', NULL::DATE,
       (p.baseline + p.lift + p.matured)::BIGINT
FROM plans p JOIN n ON n.brand = p.brand
