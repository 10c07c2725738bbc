WITH neighbours AS (
    SELECT site_id, channel, seq, time,
           lag(value) OVER w AS value_before, value, lead(value) OVER w AS value_after
    FROM (SELECT DISTINCT * FROM readings) UNPIVOT (value FOR channel IN (
        total_energy_1, l1_energy_1, l2_energy_1, l3_energy_1, total_energy_2, l1_energy_2,
        l2_energy_2, l3_energy_2))
    WINDOW w AS (PARTITION BY site_id, channel ORDER BY seq)
)
SELECT *, CASE WHEN value_after IS NULL THEN 'open'
               WHEN value_after >= value_before THEN 'glitch'
               ELSE 'restart' END AS kind
FROM neighbours
WHERE value < value_before
