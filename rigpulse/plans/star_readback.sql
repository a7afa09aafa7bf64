SELECT functional_location, equipment_type, manufacturer, temperature, pressure, maintenance_needed FROM silver
