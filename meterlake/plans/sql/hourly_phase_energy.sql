WITH hours AS (
    SELECT site_id, to_timestamp(floor(epoch(time) / 3600) * 3600) AS hour_start,
           min(time) AS first_time, min(l1_energy_2) AS l1, min(l2_energy_2) AS l2,
           min(l3_energy_2) AS l3, min(total_energy_2) AS total
    FROM readings
    GROUP BY site_id, hour_start
)
SELECT site_id, hour_start, wall::DATE AS local_date, hour(wall)::INT AS local_hour,
       ((epoch(wall) - epoch(hour_start)) / 60)::INT AS utc_offset_minutes, first_time,
       (lead(epoch(first_time)) OVER w - epoch(first_time))::BIGINT AS gap_s,
       lead(l1) OVER w - l1 AS l1_kwh, lead(l2) OVER w - l2 AS l2_kwh,
       lead(l3) OVER w - l3 AS l3_kwh, lead(total) OVER w - total AS total_kwh,
       coalesce(gap_s > 3595 AND gap_s < 3605, false) AS regular
FROM (SELECT *, timezone('Europe/Berlin', hour_start) AS wall FROM hours)
WINDOW w AS (PARTITION BY site_id ORDER BY hour_start)
