-- Growth plan per brand, scope and scenario: lift, fix coverage, articles needed and pace.
WITH {{shared_facts}}, {{shared_planning}}
SELECT brand, scope, scenario, baseline, article_yield, lift, potential, from_fixes, needed, content_only, matured,
       CASE WHEN from_fixes >= lift THEN 'covered' WHEN needed <= articles_per_month * 3 THEN 'on_track'
            ELSE 'behind' END AS pace
FROM plans
