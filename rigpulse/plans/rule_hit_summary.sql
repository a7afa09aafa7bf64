WITH r AS (
  SELECT
    coalesce(equipment_age_days > 365 AND (temperature > 90 OR vibration > 5), false) AS aged_stress,
    coalesce(temperature > 95 AND vibration > 7 AND pressure > 350, false) AS critical,
    coalesce(equipment_type = 'PUMP' AND flow_rate < 100, false) AS pump_low_flow,
    coalesce(equipment_type = 'HEAT EXCHANGER' AND temperature > 85, false) AS exchanger_hot
  FROM silver
)
SELECT 'aged_stress' AS rule_name, count(*) FILTER (WHERE aged_stress) AS fires,
  count(*) FILTER (WHERE aged_stress AND NOT (critical OR pump_low_flow OR exchanger_hot)) AS fires_alone FROM r
UNION ALL SELECT 'critical', count(*) FILTER (WHERE critical),
  count(*) FILTER (WHERE critical AND NOT (aged_stress OR pump_low_flow OR exchanger_hot)) FROM r
UNION ALL SELECT 'pump_low_flow', count(*) FILTER (WHERE pump_low_flow),
  count(*) FILTER (WHERE pump_low_flow AND NOT (aged_stress OR critical OR exchanger_hot)) FROM r
UNION ALL SELECT 'exchanger_hot', count(*) FILTER (WHERE exchanger_hot),
  count(*) FILTER (WHERE exchanger_hot AND NOT (aged_stress OR critical OR pump_low_flow)) FROM r
UNION ALL SELECT 'any_rule', count(*) FILTER (WHERE aged_stress OR critical OR pump_low_flow OR exchanger_hot),
  count(*) FILTER (WHERE aged_stress OR critical OR pump_low_flow OR exchanger_hot) FROM r
