WITH marked AS (
    SELECT *, time < max(time) OVER (PARTITION BY site_id ORDER BY seq) AS late
    FROM (SELECT DISTINCT * FROM readings)
)
SELECT site_id, seq, time, late, (epoch(time) - lag(epoch(time)) OVER w)::BIGINT AS gap_s,
       l1_energy_2 - lag(l1_energy_2) OVER w AS delta_l1_energy_2,
       l2_energy_2 - lag(l2_energy_2) OVER w AS delta_l2_energy_2,
       l3_energy_2 - lag(l3_energy_2) OVER w AS delta_l3_energy_2
FROM marked
WHERE NOT late
WINDOW w AS (PARTITION BY site_id ORDER BY seq)
UNION ALL
SELECT site_id, seq, time, late, NULL, NULL, NULL, NULL FROM marked WHERE late
