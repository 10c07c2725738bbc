WITH counters AS (
    SELECT site_id, time, 1::BIGINT AS meter, total_energy_1 AS kwh FROM readings
    UNION ALL
    SELECT site_id, time, 2, total_energy_2 FROM readings
), hours AS (
    SELECT site_id, meter, floor(epoch(time) / 3600) AS hour, max(kwh) AS kwh
    FROM counters
    GROUP BY ALL
), used AS (
    SELECT b.site_id, b.meter, to_timestamp(b.hour * 3600) AS hour_start, b.kwh - a.kwh AS kwh
    FROM hours a
    JOIN hours b ON b.site_id = a.site_id AND b.meter = a.meter AND b.hour = a.hour + 1
)
SELECT meter, hour_start, count(*) AS sites, sum(kwh) AS total_kwh, avg(kwh) AS mean_kwh,
       max(kwh) AS peak_kwh, first(site_id ORDER BY kwh DESC, site_id) AS peak_site_id
FROM used
WHERE kwh BETWEEN 0 AND 50
GROUP BY meter, hour_start
