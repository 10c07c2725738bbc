SELECT site_id, measurement, seq, time, if(value >= 80, 'red', 'green') AS level, value
FROM (SELECT DISTINCT * FROM readings)
UNPIVOT (value FOR measurement IN (vorlauftemperatur, warmwassertemperatur))
QUALIFY level <> lag(level, 1, 'green') OVER (PARTITION BY site_id, measurement ORDER BY seq)
