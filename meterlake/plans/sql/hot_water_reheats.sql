WITH steps AS (
    SELECT site_id, seq, time, warmwassertemperatur AS celsius, total_energy_1 AS energy,
           (warmwassertemperatur - lag(warmwassertemperatur) OVER w)
               / (nullif(epoch(time) - lag(epoch(time)) OVER w, 0) / 60) AS slope
    FROM (SELECT DISTINCT * FROM readings)
    WHERE warmwassertemperatur IS NOT NULL
    WINDOW w AS (PARTITION BY site_id ORDER BY time, seq)
), chains AS (
    SELECT *, sum(if(slope > 0.1::DOUBLE, 0, 1)) OVER w AS chain
    FROM steps
    WINDOW w AS (PARTITION BY site_id ORDER BY time, seq)
)
SELECT site_id, first(seq ORDER BY time) AS first_seq, min(time) AS first_time,
       max(time) AS last_time, min(celsius) AS start_celsius, max(celsius) AS end_celsius,
       last(energy ORDER BY time) - first(energy ORDER BY time) AS kwh
FROM chains
GROUP BY site_id, chain
HAVING count(*) >= 3 AND end_celsius - start_celsius >= 2
