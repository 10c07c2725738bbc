WITH compared AS (
    SELECT *, epoch(time) - lag(epoch(time)) OVER w AS gap_s,
           if(gap_s >= 30, gap_s, NULL) AS seconds,
           if(gap_s >= 30, total_energy_1 - lag(total_energy_1) OVER w, NULL) AS kwh_1,
           if(gap_s >= 30, total_energy_2 - lag(total_energy_2) OVER w, NULL) AS kwh_2
    FROM (SELECT DISTINCT * FROM readings)
    WINDOW w AS (PARTITION BY site_id ORDER BY time, seq)
)
SELECT site_id, seq, time,
       seconds AS delta_time, kwh_1 AS delta_total_energy_1, kwh_2 AS delta_total_energy_2
FROM compared c
WHERE (c.delta_time IS NULL) <> (seconds IS NULL)
   OR (c.delta_total_energy_1 IS NULL) <> (kwh_1 IS NULL)
   OR (c.delta_total_energy_2 IS NULL) <> (kwh_2 IS NULL)
   OR abs(c.delta_time - seconds) >= 1
   OR abs(c.delta_total_energy_1 - kwh_1) > 1e-6
   OR abs(c.delta_total_energy_2 - kwh_2) > 1e-6
