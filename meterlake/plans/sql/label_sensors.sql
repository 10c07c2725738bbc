SELECT site_id, seq, time, measurement,
       CASE WHEN regexp_full_match(digits, '-?[0-9]{1,8}') THEN digits::INT / 1000 END AS value
FROM (SELECT *, split_part(split_part(payload, chr(10), 2), ' ', 10)[3:] AS digits FROM w1_dumps)
JOIN sensors USING (site_id, device_id)
