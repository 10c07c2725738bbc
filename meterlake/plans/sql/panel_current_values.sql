-- Going through text makes the shortest decimal form decide, not the binary value.
SELECT site_id, time,
       round(aussentemperatur::VARCHAR::DECIMAL(38, 20), 1)::VARCHAR::DOUBLE
           AS aussentemperatur,
       round(vorlauftemperatur::VARCHAR::DECIMAL(38, 20), 1)::VARCHAR::DOUBLE
           AS vorlauftemperatur,
       round(ruecklauftemperatur::VARCHAR::DECIMAL(38, 20), 1)::VARCHAR::DOUBLE
           AS ruecklauftemperatur,
       round(warmwassertemperatur::VARCHAR::DECIMAL(38, 20), 1)::VARCHAR::DOUBLE
           AS warmwassertemperatur,
       round(zirkulationsruecklauf::VARCHAR::DECIMAL(38, 20), 1)::VARCHAR::DOUBLE
           AS zirkulationsruecklauf,
       round(frequency_1::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE
           AS grid_frequency,
       round(l1_voltage_1::VARCHAR::DECIMAL(38, 20), 1)::VARCHAR::DOUBLE
           AS grid_voltage
FROM readings
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY time DESC, seq DESC) = 1
