WITH steps AS (
    SELECT site_id, timezone('Europe/Berlin', time) AS wall,
           epoch(time) - lag(epoch(time)) OVER w AS gap_s,
           warmwassertemperatur - lag(warmwassertemperatur) OVER w AS kelvin
    FROM (SELECT DISTINCT * FROM readings)
    WINDOW w AS (PARTITION BY site_id ORDER BY time, seq)
)
SELECT site_id, wall::DATE AS local_date, hour(wall) BETWEEN 4 AND 19 AS in_band, count(*) AS n,
       sum(gap_s)::BIGINT AS covered_s, sum(kelvin) / (sum(gap_s) / 3600) AS kelvin_per_hour
FROM steps
WHERE gap_s BETWEEN 1 AND 7200 AND abs(kelvin / (gap_s / 60)) <= 0.1::DOUBLE
GROUP BY site_id, local_date, in_band
