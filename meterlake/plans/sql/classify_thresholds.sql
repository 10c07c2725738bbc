SELECT site_id, measurement, count(*) FILTER (value < 80) AS green_rows,
       count(*) FILTER (value >= 80) AS red_rows, count(*) FILTER (value IS NULL) AS null_rows,
       min(time) FILTER (value >= 80) AS first_red, max(time) FILTER (value >= 80) AS last_red
FROM readings UNPIVOT INCLUDE NULLS (value FOR measurement IN (
    aussentemperatur, vorlauftemperatur, ruecklauftemperatur, warmwassertemperatur,
    zirkulationsruecklauf, heizungsraum))
GROUP BY site_id, measurement
