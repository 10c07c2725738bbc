WITH counters AS (
    SELECT site_id, seq, time, 1::BIGINT AS meter, total_energy_1 AS kwh FROM readings
    UNION
    SELECT site_id, seq, time, 2, total_energy_2 FROM readings
), steps AS (
    SELECT site_id, meter,
           date_trunc('month', timezone('Europe/Berlin', time))::DATE AS month_start,
           kwh - lag(kwh) OVER (PARTITION BY site_id, meter ORDER BY seq) AS step
    FROM counters
    WHERE kwh <> 0
)
SELECT site_id, meter, month_start, sum(greatest(step, 0)) AS kwh, count(*) AS n,
       count(*) FILTER (step < 0) AS restarts
FROM steps
WHERE step IS NOT NULL
GROUP BY site_id, meter, month_start
