WITH days AS (
    SELECT site_id, timezone('Europe/Berlin', time)::DATE AS local_date,
           max(total_energy_1) AS wp, max(total_energy_2) AS haus
    FROM readings
    GROUP BY site_id, local_date
)
SELECT site_id, local_date, loc, counter_max,
       counter_max - lag(counter_max) OVER (PARTITION BY site_id, loc ORDER BY local_date) AS kwh
FROM days UNPIVOT INCLUDE NULLS (counter_max FOR loc IN (wp, haus))
