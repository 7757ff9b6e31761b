SELECT *, 0::DOUBLE AS target, value AS gap
FROM monitored WHERE dimension = 'uniqueness' AND value > 0
UNION ALL
SELECT *, 98, 98 - value
FROM monitored WHERE dimension <> 'uniqueness' AND (value < 98 OR value IS NULL)
