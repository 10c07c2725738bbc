SELECT site_id, seq, time,
       aussentemperatur, vorlauftemperatur, ruecklauftemperatur, warmwassertemperatur,
       zirkulationsruecklauf, frequency_1, l1_voltage_1
FROM readings
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY time DESC, seq DESC) = 1
