SELECT site_id, measurement, count(*) AS n, min(time) AS first_time, max(time) AS last_time,
       min(value) AS min_value, max(value) AS max_value,
       last(value ORDER BY time, seq) AS last_value
FROM (SELECT DISTINCT * FROM readings) UNPIVOT (value FOR measurement IN (COLUMNS(
    * EXCLUDE (site_id, seq, time, delta_time, delta_total_energy_1, delta_total_energy_2))))
GROUP BY site_id, measurement
