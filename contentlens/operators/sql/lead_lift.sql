-- Extra monthly leads per plan from added traffic and from a better conversion rate.
WITH {{shared_facts}}, {{shared_planning}}
SELECT brand, scope, scenario, lift::DOUBLE * conversion_rate AS from_traffic,
       baseline::DOUBLE * 0.002::DOUBLE AS from_conversion
FROM plans
