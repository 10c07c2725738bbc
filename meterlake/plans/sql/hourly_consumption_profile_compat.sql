WITH hours AS (
    SELECT site_id, date_trunc('hour', timezone('Europe/Berlin', time)) AS hour_start,
           max(total_energy_1) AS e1, max(total_energy_2) AS e2
    FROM readings
    GROUP BY site_id, hour_start
), growth AS (
    SELECT site_id, hour(hour_start)::INT AS hour,
           e1 - lag(e1) OVER w AS d1, e2 - lag(e2) OVER w AS d2
    FROM hours
    WINDOW w AS (PARTITION BY site_id ORDER BY hour_start)
)
SELECT site_id, hour, 'wp' AS loc, avg(d1) AS kwh FROM growth GROUP BY site_id, hour
UNION ALL
SELECT site_id, hour, 'haus', avg(d2) FROM growth GROUP BY site_id, hour
