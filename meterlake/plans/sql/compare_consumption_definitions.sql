WITH days AS (
    SELECT site_id, timezone('Europe/Berlin', time)::DATE AS local_date,
           min(total_energy_2) AS lowest, max(total_energy_2) AS highest
    FROM readings
    GROUP BY site_id, local_date
), hours AS (
    SELECT site_id, min(time) AS first_time, min(total_energy_2) AS lowest
    FROM readings
    GROUP BY site_id, floor(epoch(time) / 3600)
), pairs AS (
    SELECT site_id, timezone('Europe/Berlin', first_time)::DATE AS local_date,
           lead(epoch(first_time)) OVER w - epoch(first_time) AS gap_s,
           lead(lowest) OVER w - lowest AS kwh
    FROM hours
    WINDOW w AS (PARTITION BY site_id ORDER BY first_time)
), summed AS (
    SELECT site_id, local_date, sum(kwh) AS forward_kwh, count(kwh) AS forward_hours
    FROM pairs
    WHERE gap_s > 3595 AND gap_s < 3605
    GROUP BY site_id, local_date
)
SELECT site_id, local_date, highest - lowest AS range_kwh,
       highest - lag(highest) OVER (PARTITION BY site_id ORDER BY local_date) AS backward_kwh,
       forward_kwh, coalesce(forward_hours, 0) AS forward_hours
FROM days LEFT JOIN summed USING (site_id, local_date)
