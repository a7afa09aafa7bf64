WITH f AS (
  SELECT order_id, functional_location, CAST(opened_at AS DATE) AS opened
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM maintenance_orders)
  WHERE rn = 1 AND upper(order_type) = 'CORRECTIVE' AND status <> 'CANCELLED'
), r AS (
  SELECT functional_location, CAST("timestamp" AS DATE) AS day, unnest([
    {'n': 'aged_stress', 'hit': equipment_age_days > 365 AND (temperature > 90 OR vibration > 5)},
    {'n': 'critical', 'hit': temperature > 95 AND vibration > 7 AND pressure > 350},
    {'n': 'pump_low_flow', 'hit': equipment_type = 'PUMP' AND flow_rate < 100},
    {'n': 'exchanger_hot', 'hit': equipment_type = 'HEAT EXCHANGER' AND temperature > 85},
    {'n': 'warning', 'hit': equipment_status = 'WARNING'},
    {'n': 'any_reading', 'hit': true}]) AS x
  FROM silver WHERE CAST("timestamp" AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-24'
), d AS (SELECT x.n AS rule_name, functional_location, day, bool_or(coalesce(x.hit, false)) AS hit FROM r GROUP BY ALL),
fired AS (SELECT * FROM d WHERE hit),
j AS (
  SELECT fired.rule_name, fired.functional_location, day, order_id
  FROM fired JOIN f ON f.functional_location = fired.functional_location AND opened - day BETWEEN 1 AND 7
), a AS (SELECT rule_name, count(DISTINCT (functional_location, day)) AS followed, count(DISTINCT order_id) AS preceded FROM j GROUP BY 1)
SELECT n.rule_name, coalesce(c.days, 0) AS fired_days, coalesce(followed, 0) AS followed_days,
  coalesce(followed, 0) / c.days AS followed_share, coalesce(preceded, 0) AS failures_preceded
FROM (VALUES ('aged_stress'), ('critical'), ('pump_low_flow'), ('exchanger_hot'), ('warning'), ('any_reading')) n(rule_name)
LEFT JOIN (SELECT rule_name, count(*) AS days FROM fired GROUP BY 1) c USING (rule_name) LEFT JOIN a USING (rule_name)
