WITH polls AS (
    SELECT site_id, seq, to_timestamp(floor(epoch(min(time)))) AS time
    FROM register_frames
    GROUP BY site_id, seq
)
SELECT p.*, r.seq AS previous_seq, r.time AS previous_time,
       total_energy_1 AS previous_energy_1, total_energy_2 AS previous_energy_2
FROM polls p
LEFT JOIN readings r
    ON r.site_id = p.site_id AND r.seq <> p.seq AND (r.time, r.seq) < (p.time, p.seq)
QUALIFY row_number() OVER (PARTITION BY p.site_id, p.seq ORDER BY r.time DESC, r.seq DESC) = 1
