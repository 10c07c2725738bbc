WITH counters AS (
    SELECT site_id, time, 1::BIGINT AS meter, total_energy_1 AS kwh FROM readings
    UNION ALL
    SELECT site_id, time, 2, total_energy_2 FROM readings
), points AS (
    SELECT site_id, meter, epoch(time)::BIGINT AS t, max(kwh) AS kwh
    FROM counters
    WHERE kwh IS NOT NULL
    GROUP BY ALL
), segments AS (
    SELECT *, lead(t) OVER w AS next_t, lead(kwh) OVER w AS next_kwh
    FROM points
    WINDOW w AS (PARTITION BY site_id, meter ORDER BY t)
), inner_marks AS (
    SELECT *, unnest(range((floor(t / 900)::BIGINT + 1) * 900, next_t, 900)) AS mark
    FROM segments
    WHERE next_t - t <= 7200
), marks AS (
    SELECT site_id, meter, t AS mark, kwh FROM points WHERE t = floor(t / 900) * 900
    UNION ALL
    SELECT site_id, meter, mark, kwh + (next_kwh - kwh) * (mark - t) / (next_t - t)
    FROM inner_marks
)
SELECT a.site_id, a.meter, to_timestamp(a.mark) AS quarter_start, b.kwh - a.kwh AS kwh
FROM marks a
JOIN marks b ON b.site_id = a.site_id AND b.meter = a.meter AND b.mark = a.mark + 900
