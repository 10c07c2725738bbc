WITH points AS (
    SELECT site_id, channel, seq, time, value,
           CASE WHEN value < 207 THEN 'low' WHEN value > 253 THEN 'high' END AS kind
    FROM (SELECT DISTINCT * FROM readings)
    UNPIVOT (value FOR channel IN (l1_voltage_1, l2_voltage_1, l3_voltage_1))
), steps AS (
    SELECT *, kind = lag(kind) OVER w AND epoch(time) - lag(epoch(time)) OVER w <= 900 AS continues
    FROM points
    WINDOW w AS (PARTITION BY site_id, channel ORDER BY time, seq)
), runs AS (
    SELECT *, sum(if(continues, 0, 1)) OVER w AS run
    FROM steps
    WHERE kind IS NOT NULL
    WINDOW w AS (PARTITION BY site_id, channel ORDER BY time, seq)
)
SELECT site_id, channel, first(seq ORDER BY time, seq) AS first_seq, kind, min(time) AS first_time,
       max(time) AS last_time, count(*) AS n,
       if(kind = 'low', min(value), max(value)) AS worst_voltage
FROM runs
GROUP BY site_id, channel, kind, run
