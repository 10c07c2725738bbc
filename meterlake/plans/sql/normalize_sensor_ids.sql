WITH topics AS (
    SELECT *, CASE WHEN regexp_full_match(device_id, '[0-9a-fA-F]{2}-[0-9a-fA-F]{12}')
                   THEN upper(device_id[14:15] || device_id[12:13] || device_id[10:11]
                              || device_id[8:9] || device_id[6:7] || device_id[4:5]) END AS topic
    FROM sensors
)
SELECT site_id, measurement, device_id, topic,
       list_sort(ARRAY(SELECT DISTINCT r.measurement
                       FROM route_rules r
                       WHERE r.site_id = t.site_id AND r.topic = t.topic)) AS series
FROM topics t
