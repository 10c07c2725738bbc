WITH days AS (
    SELECT site_id, timezone('Europe/Berlin', time)::DATE AS local_date,
           avg(aussentemperatur) AS temperature, max(total_energy_1) - min(total_energy_1) AS kwh,
           min(aussentemperatur) AS outdoor_min, max(total_power_1) AS peak_kw
    FROM readings
    GROUP BY site_id, local_date
)
SELECT site_id,
       (row_number() OVER (PARTITION BY site_id ORDER BY kwh DESC, local_date))::INT AS place,
       local_date, kwh, temperature AS outdoor_mean, outdoor_min, peak_kw
FROM days
WHERE kwh > 1
QUALIFY place <= 5
