-- Every official name and alias as configured.
SELECT ticker, 'official' AS kind, official_name AS name FROM universe
UNION ALL
SELECT ticker, 'alias', unnest(aliases) FROM universe
