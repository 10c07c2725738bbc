WITH decoded AS (
    SELECT *, (words[1]::BIGINT * 65536 + words[2])::UINTEGER::BIT::FLOAT::DOUBLE AS number
    FROM register_frames
), named AS (
    SELECT site_id, seq, time, quantity || '_' || m.meter AS name,
           if(isfinite(number), number, NULL) AS value,
           (count(DISTINCT if(isfinite(number), name, NULL))
               OVER (PARTITION BY site_id, seq, time))::INT AS channels_read
    FROM decoded d
    LEFT JOIN registers USING (address)
    LEFT JOIN meters m ON m.meter = d.meter
)
SELECT * FROM named PIVOT (max(value) FOR name IN (
    'frequency_1', 'l1_voltage_1', 'l2_voltage_1', 'l3_voltage_1', 'l1_current_1',
    'l2_current_1', 'l3_current_1', 'total_power_1', 'l1_power_1', 'l2_power_1', 'l3_power_1',
    'total_energy_1', 'l1_energy_1', 'l2_energy_1', 'l3_energy_1', 'frequency_2',
    'l1_voltage_2', 'l2_voltage_2', 'l3_voltage_2', 'l1_current_2', 'l2_current_2',
    'l3_current_2', 'total_power_2', 'l1_power_2', 'l2_power_2', 'l3_power_2', 'total_energy_2',
    'l1_energy_2', 'l2_energy_2', 'l3_energy_2'))
