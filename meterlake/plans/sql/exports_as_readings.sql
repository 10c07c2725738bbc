WITH fields AS (
    SELECT line_id, site_id, string_split(line, ',') AS texts,
           try_strptime(texts[1], '%Y-%m-%d %H:%M:%S') AS utc,
           [try_cast(text AS DOUBLE) FOR text IN texts[2:]] AS v
    FROM (SELECT min(line_id) AS line_id, site_id, line FROM export_lines GROUP BY site_id, line)
), valid AS (
    SELECT line_id, site_id, timezone('UTC', utc) AS time, v
    FROM fields
    WHERE len(texts) IN (34, 40)
      AND strftime(utc, '%Y-%m-%d %H:%M:%S') = texts[1] AND year(utc) BETWEEN 1 AND 9999
      AND list_bool_and([
          text = '\N' OR (regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                          AND coalesce(isfinite(try_cast(text AS DOUBLE)), false))
          FOR text IN texts[2:]])
)
SELECT site_id, row_number() OVER (PARTITION BY site_id ORDER BY time, line_id) - 1 AS seq, time,
       v[1] AS aussentemperatur, v[2] AS vorlauftemperatur, v[3] AS ruecklauftemperatur,
       v[4] AS frequency_1, v[5] AS l1_voltage_1, v[6] AS l2_voltage_1, v[7] AS l3_voltage_1,
       v[8] AS l1_current_1, v[9] AS l2_current_1, v[10] AS l3_current_1,
       v[11] AS total_power_1, v[12] AS l1_power_1, v[13] AS l2_power_1, v[14] AS l3_power_1,
       v[15] AS total_energy_1, v[16] AS l1_energy_1, v[17] AS l2_energy_1,
       v[18] AS l3_energy_1, v[19] AS frequency_2, v[20] AS l1_voltage_2, v[21] AS l2_voltage_2,
       v[22] AS l3_voltage_2, v[23] AS l1_current_2, v[24] AS l2_current_2,
       v[25] AS l3_current_2, v[26] AS total_power_2, v[27] AS l1_power_2, v[28] AS l2_power_2,
       v[29] AS l3_power_2, v[30] AS total_energy_2, v[31] AS l1_energy_2, v[32] AS l2_energy_2,
       v[33] AS l3_energy_2, v[34] AS warmwassertemperatur, v[35] AS zirkulationsruecklauf,
       v[36] AS heizungsraum, v[37] AS delta_time, v[38] AS delta_total_energy_1,
       v[39] AS delta_total_energy_2
FROM valid
