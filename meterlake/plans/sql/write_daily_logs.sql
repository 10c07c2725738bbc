WITH texts AS (
    SELECT site_id, device_id, timezone('Europe/Berlin', time) AS wall,
           string_split(regexp_replace(payload, '\n$', ''), chr(10))[-1] AS last_line,
           split_part(last_line, '=', 2) AS digits
    FROM w1_dumps
)
SELECT site_id, wall::DATE AS local_date, device_id,
       CASE WHEN regexp_full_match(digits, '-?[0-9]{1,8}')
            THEN (digits::INT // 10 * 0.01)::DECIMAL(7, 2) END AS celsius,
       concat(strftime(wall, '%Y-%m-%d--%H-%M-%S'), '  ', device_id, '  ', celsius) AS line
FROM texts
