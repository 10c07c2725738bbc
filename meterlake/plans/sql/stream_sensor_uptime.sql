WITH steps AS (
    SELECT site_id, topic, time, epoch_us(time) - lag(epoch_us(time)) OVER w AS silence
    FROM sensor_messages
    WHERE topic IS NOT NULL AND payload IS NOT NULL
    WINDOW w AS (PARTITION BY site_id, topic ORDER BY time)
), spells AS (
    SELECT *, sum(if(silence <= 150000000, 0, 1)) OVER w AS spell
    FROM steps
    WINDOW w AS (PARTITION BY site_id, topic ORDER BY time)
)
SELECT site_id, topic, min(time) AS first_time, max(time) AS last_time, count(*) AS messages
FROM spells
GROUP BY site_id, topic, spell
