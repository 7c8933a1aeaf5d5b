-- Each side's keywords.
SELECT 'Pro-Palestine' AS side,
       unnest(['free palestine', 'gaza', 'genocide', 'occupation', 'apartheid', 'save palestine']) AS keyword
UNION ALL
SELECT 'Pro-Israel', unnest(['stand with israel', 'hamas is isis', 'idf', 'right to defend', 'zionist'])
