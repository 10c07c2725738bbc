WITH points AS (
    SELECT site_id, aussentemperatur AS x, vorlauftemperatur AS y
    FROM readings
    WHERE total_power_1 > 0.5 AND aussentemperatur < 80 AND vorlauftemperatur < 80
), lines AS (
    SELECT site_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points
    GROUP BY site_id
    HAVING count(*) >= 10 AND max(x) - min(x) >= 1
)
SELECT site_id, count(*) AS n, slope, intercept, sqrt(avg((y - intercept - slope * x) ^ 2)) AS rmse
FROM points LEFT JOIN lines USING (site_id)
GROUP BY site_id, slope, intercept
