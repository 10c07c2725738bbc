WITH texts AS (
    SELECT *, string_split(regexp_replace(payload, '\n$', ''), chr(10))[-1] AS last_line,
           split_part(last_line, '=', 2) AS logged_text,
           split_part(split_part(payload, chr(10), 2), ' ', 10)[3:] AS stored_text
    FROM w1_dumps
), numbers AS (
    SELECT *,
           if(regexp_full_match(logged_text, '-?[0-9]{1,8}'), logged_text, NULL)::INT AS logged,
           if(regexp_full_match(stored_text, '-?[0-9]{1,8}'), stored_text, NULL)::INT AS stored
    FROM texts
)
SELECT site_id, seq, time, device_id, (logged // 10 * 0.01)::DECIMAL(7, 2) AS logged_celsius,
       stored / 1000 AS stored_celsius,
       coalesce(abs(stored - logged // 10 * 10) < 10, logged IS NULL AND stored IS NULL) AS agrees
FROM numbers
