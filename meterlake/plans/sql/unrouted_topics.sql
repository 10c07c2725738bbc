WITH topics AS (
    SELECT site_id, topic, count(*) AS messages, min(time) AS first_time, max(time) AS last_time
    FROM sensor_messages ANTI JOIN route_rules USING (site_id, topic)
    WHERE topic IS NOT NULL
    GROUP BY site_id, topic
)
SELECT *, EXISTS (
    FROM route_rules r
    WHERE r.site_id = t.site_id
      AND translate(trim(r.topic, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        = translate(trim(t.topic, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
) AS near_miss
FROM topics t
