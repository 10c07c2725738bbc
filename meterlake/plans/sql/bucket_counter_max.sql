WITH hours AS (
    SELECT site_id, to_timestamp(floor(epoch(time) / 3600) * 3600) AS hour_start,
           max(total_energy_1) AS total_energy_1, max(total_energy_2) AS total_energy_2
    FROM readings
    GROUP BY site_id, hour_start
)
SELECT *, total_energy_1 - lag(total_energy_1) OVER w AS heat_pump_kwh,
       total_energy_2 - lag(total_energy_2) OVER w AS house_kwh
FROM hours
WINDOW w AS (PARTITION BY site_id ORDER BY hour_start)
