SELECT site_id, measurement, time, payload AS value
FROM sensor_messages JOIN route_rules USING (site_id, topic)
WHERE payload IS NOT NULL
