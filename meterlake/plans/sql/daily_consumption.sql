WITH days AS (
    SELECT site_id, timezone('Europe/Berlin', time)::DATE AS local_date,
           max(total_energy_1) AS wp, max(total_energy_2) AS haus
    FROM readings
    GROUP BY site_id, local_date
)
SELECT site_id, local_date,
       wp - lag(wp) OVER w AS heat_pump_kwh, haus - lag(haus) OVER w AS house_kwh
FROM days
WINDOW w AS (PARTITION BY site_id ORDER BY local_date)
