WITH texts AS (
    SELECT *, split_part(payload, chr(10), 1) AS verdict,
           split_part(split_part(payload, chr(10), 2), ' ', 10)[3:] AS digits
    FROM (SELECT DISTINCT * FROM w1_dumps)
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(digits, '-?[0-9]{1,8}') THEN digits::INT / 1000 END AS value
    FROM texts
), listed AS (
    SELECT site_id, device_id, string_agg(measurement, ',' ORDER BY measurement) AS names
    FROM sensors
    GROUP BY site_id, device_id
)
SELECT site_id, device_id, names, count(seq) AS dumps, count(seq) - count(value) AS unreadable,
       count(*) FILTER (value = 85) AS power_on, count(*) FILTER (verdict LIKE '%NO') AS crc_failed
FROM parsed FULL JOIN listed USING (site_id, device_id)
GROUP BY site_id, device_id, names
