WITH days AS (
    SELECT site_id, timezone('Europe/Berlin', time)::DATE AS local_date,
           avg(aussentemperatur) AS temperature, max(total_energy_1) - min(total_energy_1) AS kwh
    FROM readings
    WHERE aussentemperatur IS NOT NULL AND total_energy_1 IS NOT NULL
    GROUP BY site_id, local_date
    HAVING epoch(max(time)) - epoch(min(time)) >= 72000 AND kwh > 1 AND kwh <= 200
), months AS (
    SELECT site_id, date_trunc('month', local_date)::DATE AS month_start, count(*) AS days,
           sum(kwh) AS kwh, sum(20 - temperature) AS degree_days
    FROM days
    WHERE round(temperature, 6) < 15
    GROUP BY site_id, month_start
)
SELECT *, kwh / degree_days AS kwh_per_degree_day,
       rank() OVER (
           PARTITION BY month_start ORDER BY round(kwh / degree_days, 6) DESC) AS fleet_rank
FROM months
