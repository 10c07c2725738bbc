SELECT site_id, to_timestamp(floor(epoch(time) / 3600) * 3600) AS hour_start,
       min(time) AS first_time, min(l1_energy_2) AS l1_energy_2, min(l2_energy_2) AS l2_energy_2,
       min(l3_energy_2) AS l3_energy_2, min(total_energy_2) AS total_energy_2,
       avg(epoch(timezone('Europe/Berlin', time)::TIME)) AS mean_second,
       min(hour(timezone('Europe/Berlin', time)))::INT AS local_hour
FROM readings
GROUP BY site_id, hour_start
