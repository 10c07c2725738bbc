WITH in_range AS (
    SELECT DISTINCT * FROM readings
    WHERE time BETWEEN TIMESTAMPTZ '2025-03-29 06:00:00+00' AND TIMESTAMPTZ '2025-03-31 18:00:00+00'
), polls AS (
    SELECT * FROM in_range
    WHERE site_id = (SELECT site_id FROM in_range GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
), cells AS (
    SELECT site_id, series, seq, time, value
    FROM polls UNPIVOT INCLUDE NULLS (value FOR series IN (
        aussentemperatur, vorlauftemperatur, ruecklauftemperatur, warmwassertemperatur,
        zirkulationsruecklauf, heizungsraum, total_power_1, frequency_1, l1_voltage_1))
), days AS (
    SELECT site_id, timezone('UTC', date_trunc('day', timezone('UTC', time))) AS midnight,
           max(seq) AS seq, min(aussentemperatur) AS lowest, max(aussentemperatur) AS highest
    FROM polls
    GROUP BY 1, 2
), points AS (
    SELECT 'outdoor_trend' AS panel, * FROM cells WHERE series = 'aussentemperatur'
    UNION ALL
    SELECT 'temperatures_power', * FROM cells WHERE series NOT IN ('frequency_1', 'l1_voltage_1')
    UNION ALL
    SELECT 'temperature_graph', * FROM cells
    WHERE series NOT IN ('heizungsraum', 'total_power_1', 'frequency_1', 'l1_voltage_1')
    UNION ALL
    SELECT 'current_values', * FROM cells
    WHERE series NOT IN ('heizungsraum', 'total_power_1')
      AND seq = (SELECT seq FROM polls ORDER BY time DESC, seq DESC LIMIT 1)
    UNION ALL
    SELECT 'daily_extremes', site_id, 'outdoor_min', seq, midnight, lowest FROM days
    UNION ALL
    SELECT 'daily_extremes', site_id, 'outdoor_max', seq, midnight, highest FROM days
)
SELECT site_id, panel, series, seq, time, timezone('Europe/Berlin', time) AS local_time, value,
       CASE WHEN panel = 'temperature_graph' THEN hour(local_time) BETWEEN 4 AND 19 END AS in_band
FROM points
