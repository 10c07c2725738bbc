WITH hours AS (
    SELECT site_id, min(time) AS first_time,
           min(l1_energy_2) AS l1, min(l2_energy_2) AS l2, min(l3_energy_2) AS l3
    FROM readings
    GROUP BY site_id, to_timestamp(floor(epoch(time) / 3600) * 3600)
), pairs AS (
    SELECT site_id, hour(timezone('Europe/Berlin', first_time))::VARCHAR AS hour,
           lead(epoch(first_time)) OVER w - epoch(first_time) AS gap_s,
           lead(l1) OVER w - l1 AS d1, lead(l2) OVER w - l2 AS d2, lead(l3) OVER w - l3 AS d3
    FROM hours
    WINDOW w AS (PARTITION BY site_id ORDER BY first_time)
)
SELECT site_id, hour, avg(d1) AS l1_kwh, avg(d2) AS l2_kwh, avg(d3) AS l3_kwh
FROM pairs
WHERE gap_s > 3595 AND gap_s < 3605
GROUP BY site_id, hour
