WITH polls AS (
    SELECT DISTINCT site_id, seq, time, aussentemperatur, vorlauftemperatur, total_power_1
    FROM readings
)
SELECT site_id, seq, time, measurement, value,
       CASE WHEN count(value) OVER five = 5 THEN avg(value) OVER five END AS mean_5,
       CASE WHEN count(value) OVER sixty >= 55 THEN avg(value) OVER sixty END AS mean_60
FROM polls UNPIVOT INCLUDE NULLS (
    value FOR measurement IN (aussentemperatur, vorlauftemperatur, total_power_1))
WINDOW five AS (PARTITION BY site_id, measurement ORDER BY time, seq
                ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING),
       sixty AS (PARTITION BY site_id, measurement ORDER BY time, seq
                 ROWS BETWEEN 30 PRECEDING AND 29 FOLLOWING)
