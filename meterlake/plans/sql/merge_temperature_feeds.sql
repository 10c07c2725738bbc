WITH topics AS (
    SELECT *, CASE WHEN regexp_full_match(device_id, '[0-9a-fA-F]{2}-[0-9a-fA-F]{12}')
                   THEN upper(device_id[14:15] || device_id[12:13] || device_id[10:11]
                              || device_id[8:9] || device_id[6:7] || device_id[4:5]) END AS topic
    FROM sensors
), candidates AS (
    SELECT site_id, measurement, 'collector' AS origin, time, value
    FROM readings UNPIVOT (value FOR measurement IN (
        aussentemperatur, vorlauftemperatur, ruecklauftemperatur, warmwassertemperatur,
        zirkulationsruecklauf, heizungsraum))
    UNION ALL
    SELECT site_id, measurement, 'flow', time, payload
    FROM sensor_messages JOIN topics USING (site_id, topic)
    WHERE payload IS NOT NULL
)
SELECT site_id, measurement, to_timestamp(floor(epoch(time) / 60) * 60) AS minute_start,
       origin, time, value
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY site_id, measurement, minute_start ORDER BY origin, time DESC, value DESC) = 1
