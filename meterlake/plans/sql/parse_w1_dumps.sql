WITH texts AS (
    SELECT *, split_part(payload, chr(10), 1) AS verdict,
           split_part(split_part(payload, chr(10), 2), ' ', 10)[3:] AS digits
    FROM w1_dumps
)
SELECT site_id, seq, time, device_id,
       CASE WHEN regexp_full_match(digits, '-?[0-9]{1,8}') THEN digits::INT / 1000 END AS celsius,
       CASE WHEN verdict LIKE '%YES' THEN true WHEN verdict LIKE '%NO' THEN false END AS crc_ok
FROM texts
