WITH days AS (
    SELECT site_id, timezone('Europe/Berlin', time)::DATE AS local_date,
           avg(aussentemperatur) AS temperature, max(total_energy_1) - min(total_energy_1) AS kwh
    FROM readings
    WHERE aussentemperatur IS NOT NULL AND total_energy_1 IS NOT NULL
    GROUP BY site_id, local_date
    HAVING epoch(max(time)) - epoch(min(time)) >= 72000 AND kwh > 1 AND kwh <= 200
), lines AS (
    SELECT site_id, regr_slope(kwh, temperature) AS slope,
           regr_intercept(kwh, temperature) AS intercept
    FROM days
    GROUP BY site_id
    HAVING count(*) >= 10 AND max(temperature) - min(temperature) >= 1
), expected AS (
    SELECT days.*, intercept + slope * temperature AS expected_kwh
    FROM days JOIN lines USING (site_id)
), errors AS (
    SELECT *, sqrt(avg((kwh - expected_kwh) ^ 2) OVER (PARTITION BY site_id)) AS rmse
    FROM expected
)
SELECT * EXCLUDE (rmse), (kwh - expected_kwh) / rmse AS score
FROM errors
WHERE rmse >= 0.001 AND abs(score) > 2
