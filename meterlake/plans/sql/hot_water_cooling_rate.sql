WITH slopes AS (
    SELECT site_id, seq, time, warmwassertemperatur AS water,
           nullif(epoch(time) - lag(epoch(time)) OVER w, 0) / 60 AS minutes,
           (vorlauftemperatur - lag(vorlauftemperatur) OVER w) / minutes AS supply_slope,
           (warmwassertemperatur - lag(warmwassertemperatur) OVER w) / minutes AS water_slope,
           if(abs(water_slope) <= 0.1::DOUBLE, water_slope, NULL) AS masked
    FROM (SELECT DISTINCT * FROM readings)
    WINDOW w AS (PARTITION BY site_id ORDER BY time, seq)
)
SELECT site_id, seq, time,
       if(count(water) OVER five = 5, avg(water) OVER five, NULL) AS water_smooth,
       supply_slope, water_slope, masked AS water_slope_masked,
       if(count(masked) OVER sixty >= 55, avg(masked) OVER sixty, NULL) AS water_slope_smooth
FROM slopes
WINDOW
    five AS (PARTITION BY site_id ORDER BY time, seq ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING),
    sixty AS (PARTITION BY site_id ORDER BY time, seq ROWS BETWEEN 30 PRECEDING AND 29 FOLLOWING)
