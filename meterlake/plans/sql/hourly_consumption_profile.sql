WITH hours AS (
    SELECT site_id, to_timestamp(floor(epoch(time) / 3600) * 3600) AS hour_start,
           max(total_energy_1) AS e1, max(total_energy_2) AS e2
    FROM readings
    GROUP BY site_id, hour_start
), growth AS (
    SELECT site_id, hour(timezone('Europe/Berlin', hour_start))::INT AS hour,
           e1 - lag(e1) OVER w AS d1, e2 - lag(e2) OVER w AS d2
    FROM hours
    WINDOW w AS (PARTITION BY site_id ORDER BY hour_start)
)
SELECT site_id, hour, avg(d1) AS heat_pump_kwh, avg(d2) AS house_kwh
FROM growth
GROUP BY site_id, hour
