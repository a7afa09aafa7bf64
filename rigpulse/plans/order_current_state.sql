WITH d AS (SELECT DISTINCT * FROM maintenance_orders),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM d) WHERE rn = 1),
revs AS (SELECT order_id, count(DISTINCT revision) AS revisions FROM d GROUP BY 1)
SELECT t.order_id, t.revision, t.functional_location, upper(t.order_type) AS order_type, t.status, t.priority,
  t.opened_at, t.updated_at, t.closed_at, t.cost, t.failure_code, t.notes, r.revisions
FROM top t JOIN revs r USING (order_id)
