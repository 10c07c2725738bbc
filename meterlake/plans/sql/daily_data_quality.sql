WITH polls AS (
    SELECT *, count(*) AS copies FROM readings GROUP BY ALL
), marked AS (
    SELECT site_id, time, copies, delta_time,
           max(time) OVER (PARTITION BY site_id ORDER BY seq) AS newest_time,
           list_value(*COLUMNS('^(frequency|l[123]_.*|total_.*)_[12]$')) AS channels,
           [aussentemperatur, vorlauftemperatur, ruecklauftemperatur, warmwassertemperatur,
            zirkulationsruecklauf, heizungsraum] AS temperatures
    FROM polls
)
SELECT site_id, timezone('UTC', time)::DATE AS utc_date, count(*) AS n,
       sum(copies - 1)::BIGINT AS repeats,
       count(*) FILTER (delta_time < 30) AS short_intervals,
       count(*) FILTER (time < newest_time) AS clock_behind,
       count(*) FILTER (list_count(channels) < 30) AS meters_missing,
       count(*) FILTER (list_count(temperatures) < 6) AS temperatures_missing,
       count(*) FILTER (list_contains(temperatures, 85)) AS power_on
FROM marked
GROUP BY site_id, utc_date
