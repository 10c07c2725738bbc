WITH steps AS (
    SELECT *, lag(total_power_1) OVER w > 0.5
              AND epoch(time) - lag(epoch(time)) OVER w <= 900 AS continues
    FROM (SELECT DISTINCT * FROM readings)
    WHERE total_power_1 IS NOT NULL
    WINDOW w AS (PARTITION BY site_id ORDER BY time, seq)
), runs AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY site_id ORDER BY time, seq) AS run
    FROM steps
    WHERE total_power_1 > 0.5
)
SELECT site_id, first(seq ORDER BY time, seq) AS first_seq, min(time) AS first_time,
       max(time) AS last_time, count(*) AS n, max(total_energy_1) - min(total_energy_1) AS kwh,
       max(vorlauftemperatur) AS max_supply,
       avg(vorlauftemperatur - ruecklauftemperatur) AS mean_spread
FROM runs
GROUP BY site_id, run
