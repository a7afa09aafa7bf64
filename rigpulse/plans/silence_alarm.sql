WITH t AS (SELECT DISTINCT functional_location, "timestamp" AS silent_since FROM bronze),
n AS (SELECT *, lead(silent_since) OVER (PARTITION BY functional_location ORDER BY silent_since) AS ended_at FROM t)
SELECT functional_location, silent_since, silent_since + INTERVAL 72 HOUR AS raised_at, ended_at
FROM n
WHERE coalesce(ended_at, (SELECT max(silent_since) FROM t)) > silent_since + INTERVAL 72 HOUR
