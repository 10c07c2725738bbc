WITH days AS (
    SELECT site_id, timezone('Europe/Berlin', time)::DATE AS local_date,
           max(total_energy_1) - min(total_energy_1) AS kwh,
           avg(aussentemperatur) AS "Außentemperatur", avg(heizungsraum) AS "Heizungsraum"
    FROM readings
    GROUP BY site_id, local_date
), points AS (
    SELECT *
    FROM days UNPIVOT (temperature FOR location IN ("Außentemperatur", "Heizungsraum"))
    WHERE kwh > 1
), lines AS (
    SELECT site_id, location, count(*) AS n,
           max(temperature) - min(temperature) >= 1e-9 AS defined,
           if(defined AND max(kwh) - min(kwh) >= 1e-9, corr(kwh, temperature), NULL) AS r,
           if(defined, regr_slope(kwh, temperature), NULL) AS slope,
           if(defined, regr_intercept(kwh, temperature), NULL) AS intercept
    FROM points
    GROUP BY site_id, location
)
SELECT site_id, location, n, r, slope, intercept, r * r AS r2 FROM lines
