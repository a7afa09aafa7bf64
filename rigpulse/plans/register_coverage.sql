-- Per position: readings at times no (de-duplicated) registered installation covers, and installations that
-- never report while installed; only positions with either are listed.
WITH inst AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY functional_location, equipment_type, manufacturer, installed_at ORDER BY install_id) AS rn
                 FROM asset_register) WHERE rn = 1
),
t AS (SELECT functional_location, "timestamp", count(*) AS n FROM bronze GROUP BY 1, 2),
m AS (
  SELECT t.functional_location, t."timestamp", t.n, i.install_id
  FROM t LEFT JOIN inst i ON i.functional_location = t.functional_location AND i.installed_at <= t."timestamp"
   AND (i.removed_at IS NULL OR t."timestamp" < i.removed_at)
),
pt AS (SELECT functional_location, "timestamp", max(n) AS n, bool_or(install_id IS NOT NULL) AS covered FROM m GROUP BY 1, 2),
rs AS (
  SELECT functional_location, sum(n) AS readings, sum(CASE WHEN NOT covered THEN n ELSE 0 END) AS unregistered_readings,
    min(CASE WHEN NOT covered THEN "timestamp" END) AS first_unregistered
  FROM pt GROUP BY 1
),
rep AS (SELECT DISTINCT install_id FROM m WHERE install_id IS NOT NULL),
ins AS (
  SELECT i.functional_location, count(*) AS installations, count(*) FILTER (WHERE rep.install_id IS NULL) AS silent_installations
  FROM inst i LEFT JOIN rep USING (install_id) GROUP BY 1
)
SELECT coalesce(rs.functional_location, ins.functional_location) AS functional_location,
  coalesce(rs.readings, 0) AS readings, coalesce(rs.unregistered_readings, 0) AS unregistered_readings, rs.first_unregistered,
  coalesce(ins.installations, 0) AS installations, coalesce(ins.silent_installations, 0) AS silent_installations
FROM rs FULL OUTER JOIN ins ON rs.functional_location = ins.functional_location
WHERE coalesce(rs.unregistered_readings, 0) > 0 OR coalesce(ins.silent_installations, 0) > 0
