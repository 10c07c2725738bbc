SELECT site_id, to_timestamp(floor(epoch(time) / 60) * 60) AS minute_start,
       last(payload ORDER BY time, payload)
           FILTER (measurement = 'Vorlauftemperatur') AS supply_celsius,
       last(payload ORDER BY time, payload)
           FILTER (measurement = 'Rücklauftemperatur') AS return_celsius,
       supply_celsius - return_celsius AS spread
FROM sensor_messages JOIN route_rules USING (site_id, topic)
WHERE payload IS NOT NULL
GROUP BY site_id, minute_start
HAVING spread IS NOT NULL
