WITH points AS (
    SELECT site_id, measurement, seq, time, value,
           row_number() OVER (PARTITION BY site_id, measurement ORDER BY time, seq)
           - row_number() OVER (PARTITION BY site_id, measurement, value ORDER BY time, seq) AS run
    FROM (SELECT DISTINCT * FROM readings) UNPIVOT (value FOR measurement IN (
        aussentemperatur, vorlauftemperatur, ruecklauftemperatur, warmwassertemperatur,
        zirkulationsruecklauf, heizungsraum))
)
SELECT site_id, measurement, first(seq ORDER BY time, seq) AS first_seq, min(time) AS first_time,
       max(time) AS last_time, count(*) AS n, value
FROM points
GROUP BY site_id, measurement, value, run
HAVING n >= 10 AND epoch(last_time) - epoch(first_time) >= 10800
