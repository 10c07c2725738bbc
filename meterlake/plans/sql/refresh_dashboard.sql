WITH panels AS (
    SELECT site_id, 'outdoor_trend' AS panel, time
    FROM readings
    WHERE time BETWEEN TIMESTAMPTZ '2025-03-31 17:00:00+00' AND TIMESTAMPTZ '2025-03-31 23:00:00+00'
    UNION ALL
    SELECT site_id, unnest(['temperatures_power', 'temperature_graph']), time FROM readings
    UNION ALL
    SELECT DISTINCT site_id, 'daily_extremes', to_timestamp(floor(epoch(time) / 86400) * 86400)
    FROM readings
    UNION ALL
    SELECT site_id, 'current_values', max(time) FROM readings GROUP BY site_id
)
SELECT site_id, panel, count(*) AS n, min(time) AS first_time, max(time) AS last_time
FROM panels
GROUP BY site_id, panel
