WITH points AS (
    SELECT site_id, seq, time, 1::BIGINT AS meter, total_power_1 AS kw, total_energy_1 AS kwh
    FROM readings
    UNION
    SELECT site_id, seq, time, 2, total_power_2, total_energy_2 FROM readings
), intervals AS (
    SELECT site_id, meter, timezone('Europe/Berlin', time)::DATE AS local_date,
           epoch(time) - lag(epoch(time)) OVER w AS gap_s,
           (kw + lag(kw) OVER w) / 2 AS mean_kw, kwh - lag(kwh) OVER w AS growth
    FROM points
    WHERE kw IS NOT NULL AND kwh IS NOT NULL
    WINDOW w AS (PARTITION BY site_id, meter ORDER BY time, seq)
)
SELECT site_id, meter, local_date, sum(gap_s)::BIGINT AS covered_s,
       sum(mean_kw * gap_s / 3600) AS power_kwh, sum(growth) AS counter_kwh,
       power_kwh / nullif(counter_kwh, 0) AS ratio
FROM intervals
WHERE gap_s BETWEEN 1 AND 900 AND growth >= 0
GROUP BY site_id, meter, local_date
