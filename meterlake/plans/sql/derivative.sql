SELECT site_id, seq, time, vorlauftemperatur,
       (vorlauftemperatur - lag(vorlauftemperatur) OVER w)
           / (nullif(epoch(time) - lag(epoch(time)) OVER w, 0) / 60) AS slope
FROM (SELECT DISTINCT * FROM readings)
WINDOW w AS (PARTITION BY site_id ORDER BY time, seq)
