SELECT site_id, seq, time, timezone('Europe/Berlin', time) AS local_time,
       aussentemperatur, vorlauftemperatur, ruecklauftemperatur, warmwassertemperatur,
       zirkulationsruecklauf, hour(local_time) BETWEEN 4 AND 19 AS in_band
FROM readings
ORDER BY site_id, time, seq
