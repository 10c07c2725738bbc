WITH days AS (
    SELECT site_id, timezone('Europe/Berlin', time)::DATE AS local_date,
           max(l1_energy_2) - min(l1_energy_2) AS l1_kwh,
           max(l2_energy_2) - min(l2_energy_2) AS l2_kwh,
           max(l3_energy_2) - min(l3_energy_2) AS l3_kwh,
           max(total_energy_2) - min(total_energy_2) AS total_kwh,
           l1_kwh + l2_kwh + l3_kwh AS phases, greatest(l1_kwh, l2_kwh, l3_kwh) AS most
    FROM readings
    WHERE l1_energy_2 + l2_energy_2 + l3_energy_2 + total_energy_2 IS NOT NULL
    GROUP BY site_id, local_date
)
SELECT * EXCLUDE (phases, most), total_kwh - phases AS unexplained_kwh,
       if(phases = 0, NULL, 'L' || list_position([l1_kwh, l2_kwh, l3_kwh], most)) AS heaviest_phase,
       most / nullif(phases, 0) AS heaviest_share
FROM days
