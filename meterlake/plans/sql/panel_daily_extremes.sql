SELECT site_id, to_timestamp(floor(epoch(time) / 86400) * 86400) AS day_start,
       min(aussentemperatur) AS outdoor_min, max(aussentemperatur) AS outdoor_max
FROM readings
GROUP BY site_id, day_start
ORDER BY site_id, day_start
