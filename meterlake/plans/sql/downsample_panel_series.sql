WITH points AS (
    SELECT site_id, measurement, time, value,
           unnest(['hour', 'day']) AS grain, unnest([3600, 86400]) AS width
    FROM readings UNPIVOT (value FOR measurement IN (
        aussentemperatur, vorlauftemperatur, ruecklauftemperatur, warmwassertemperatur,
        zirkulationsruecklauf, heizungsraum, total_power_1))
)
SELECT site_id, measurement, grain,
       to_timestamp(floor(epoch(time) / width) * width) AS bucket_start, count(*) AS n,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM points
GROUP BY site_id, measurement, grain, bucket_start
