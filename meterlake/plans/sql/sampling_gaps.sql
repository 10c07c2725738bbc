WITH gaps AS (
    SELECT site_id, lag(time) OVER (PARTITION BY site_id ORDER BY time) AS gap_start,
           time AS gap_end, (epoch(gap_end) - epoch(gap_start))::BIGINT AS gap_s
    FROM (SELECT DISTINCT site_id, time FROM readings)
), usual AS (
    SELECT site_id, list(gap_s ORDER BY gap_s)[(count(*) + 1) // 2] AS usual_s
    FROM gaps
    WHERE gap_s IS NOT NULL
    GROUP BY site_id
)
SELECT *, (2 * gap_s + usual_s) // (2 * usual_s) - 1 AS missed_polls
FROM gaps JOIN usual USING (site_id)
WHERE 2 * gap_s > 5 * usual_s
