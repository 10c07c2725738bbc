SELECT site_id, seq, time, lag(seq) OVER w AS previous_seq,
       (epoch(time) - lag(epoch(time)) OVER w)::BIGINT AS gap_s,
       l1_energy_1 - lag(l1_energy_1) OVER w AS delta_l1_energy_1,
       l2_energy_1 - lag(l2_energy_1) OVER w AS delta_l2_energy_1,
       l3_energy_1 - lag(l3_energy_1) OVER w AS delta_l3_energy_1,
       l1_energy_2 - lag(l1_energy_2) OVER w AS delta_l1_energy_2,
       l2_energy_2 - lag(l2_energy_2) OVER w AS delta_l2_energy_2,
       l3_energy_2 - lag(l3_energy_2) OVER w AS delta_l3_energy_2
FROM (SELECT DISTINCT * FROM readings)
WINDOW w AS (PARTITION BY site_id ORDER BY time, seq)
