WITH b AS (SELECT *, row_number() OVER () AS rid FROM bronze),
j AS (
  SELECT b.rid, b.functional_location, b."timestamp", r.install_id,
    upper(trim(b.equipment_type)) = upper(trim(r.equipment_type)) AND upper(trim(b.manufacturer)) = upper(trim(r.manufacturer)) AS same
  FROM b LEFT JOIN asset_register r
    ON r.functional_location = b.functional_location AND r.installed_at <= b."timestamp"
   AND (r.removed_at IS NULL OR b."timestamp" < r.removed_at)
),
per AS (
  SELECT rid, functional_location, "timestamp", bool_or(coalesce(same, false)) AS matched, bool_or(install_id IS NOT NULL) AS registered
  FROM j GROUP BY 1, 2, 3
)
SELECT functional_location, count(*) AS mismatched, count(*) FILTER (WHERE NOT registered) AS unregistered,
  min("timestamp") AS first_mismatch
FROM per WHERE NOT matched GROUP BY 1
