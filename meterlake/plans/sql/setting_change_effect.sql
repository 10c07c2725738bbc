WITH days AS (
    SELECT site_id, timezone('Europe/Berlin', time)::DATE AS local_date,
           avg(aussentemperatur) AS temperature, max(total_energy_1) - min(total_energy_1) AS kwh
    FROM readings
    GROUP BY site_id, local_date
    HAVING kwh > 1 AND temperature IS NOT NULL
)
SELECT change_id, c.site_id, valid_from,
       count(*) FILTER (local_date < valid_from) AS days_before,
       count(*) FILTER (local_date >= valid_from) AS days_after,
       avg(kwh) FILTER (local_date < valid_from) AS kwh_before,
       avg(kwh) FILTER (local_date >= valid_from) AS kwh_after,
       avg(temperature) FILTER (local_date < valid_from) AS outdoor_before,
       avg(temperature) FILTER (local_date >= valid_from) AS outdoor_after,
       kwh_after - kwh_before AS kwh_change
FROM setting_changes c
LEFT JOIN days d ON d.site_id = c.site_id AND local_date - valid_from BETWEEN -14 AND 13
WHERE valid_from IS NOT NULL
GROUP BY change_id, c.site_id, valid_from
