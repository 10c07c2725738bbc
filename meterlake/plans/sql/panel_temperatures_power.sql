SELECT site_id, seq, time,
       aussentemperatur, vorlauftemperatur, ruecklauftemperatur, warmwassertemperatur,
       zirkulationsruecklauf, heizungsraum, total_power_1 AS heat_pump_kw
FROM readings
ORDER BY site_id, time, seq
