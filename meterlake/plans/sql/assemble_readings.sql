WITH captured AS (
    SELECT site_id, seq, time, quantity || '_' || m.meter AS name,
           (words[1]::BIGINT * 65536 + words[2])::UINTEGER::BIT::FLOAT::DOUBLE AS value
    FROM register_frames f
    LEFT JOIN registers USING (address)
    LEFT JOIN meters m ON m.meter = f.meter
    UNION ALL
    SELECT site_id, seq, time, measurement,
           CASE WHEN regexp_full_match(digits, '-?[0-9]{1,8}') THEN digits::INT / 1000 END
    FROM (SELECT *, split_part(split_part(payload, chr(10), 2), ' ', 10)[3:] AS digits
          FROM w1_dumps)
    LEFT JOIN sensors USING (site_id, device_id)
), polls AS (
    SELECT site_id, seq, to_timestamp(floor(epoch(min(time)))) AS time
    FROM captured
    GROUP BY site_id, seq
), known AS (
    SELECT site_id, seq, name, round(value, 12) AS value FROM captured WHERE isfinite(value)
), needed AS (
    SELECT site_id, seq, unnest((SELECT list(quantity) FROM registers)) || '_' || meter AS name
    FROM (SELECT *, unnest((SELECT list(meter) FROM meters)) AS meter FROM polls)
    UNION ALL
    SELECT site_id, seq, measurement FROM polls JOIN sensors USING (site_id)
), lacking AS (
    SELECT * FROM needed ANTI JOIN known USING (site_id, seq, name)
), wide AS (
    SELECT * FROM known PIVOT (max(value) FOR name IN (
        'frequency_1', 'l1_voltage_1', 'l2_voltage_1', 'l3_voltage_1', 'l1_current_1',
        'l2_current_1', 'l3_current_1', 'total_power_1', 'l1_power_1', 'l2_power_1',
        'l3_power_1', 'total_energy_1', 'l1_energy_1', 'l2_energy_1', 'l3_energy_1',
        'frequency_2', 'l1_voltage_2', 'l2_voltage_2', 'l3_voltage_2', 'l1_current_2',
        'l2_current_2', 'l3_current_2', 'total_power_2', 'l1_power_2', 'l2_power_2',
        'l3_power_2', 'total_energy_2', 'l1_energy_2', 'l2_energy_2', 'l3_energy_2',
        'aussentemperatur', 'vorlauftemperatur', 'ruecklauftemperatur', 'warmwassertemperatur',
        'zirkulationsruecklauf', 'heizungsraum'))
)
SELECT *, (SELECT coalesce(string_agg(name, ',' ORDER BY name), '')
           FROM lacking l
           WHERE l.site_id = polls.site_id AND l.seq = polls.seq) AS missing
FROM polls LEFT JOIN wide USING (site_id, seq)
