WITH sent AS (
    SELECT site_id, time, payload
    FROM sensor_messages JOIN route_rules USING (site_id, topic)
    WHERE measurement = 'Außentemperatur' AND payload IS NOT NULL
), matches AS (
    SELECT r.site_id, r.time, payload - aussentemperatur AS diff,
           abs(epoch_us(m.time) - epoch_us(r.time)) AS apart
    FROM readings r JOIN sent m USING (site_id)
    WHERE aussentemperatur IS NOT NULL AND apart <= 60000000
    QUALIFY row_number() OVER (PARTITION BY r.site_id, seq ORDER BY apart, m.time, payload) = 1
)
SELECT site_id, timezone('UTC', time)::DATE AS utc_date, count(*) AS n, avg(diff) AS mean_diff,
       avg(abs(diff)) AS mean_abs_diff, max(abs(diff)) AS max_abs_diff
FROM matches
GROUP BY site_id, utc_date
