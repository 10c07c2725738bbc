WITH fields AS (
    SELECT line_id, site_id, string_split(regexp_replace(line, '\r$', ''), '  ') AS texts,
           try_strptime(texts[1], '%Y-%m-%d--%H-%M-%S') AS local_time
    FROM log_lines
), candidates AS (
    SELECT *, [instant
               FOR instant IN [timezone('UTC', local_time - to_hours(h)) FOR h IN [2, 1]]
               IF timezone('Europe/Berlin', instant) = local_time] AS instants
    FROM fields
    WHERE strftime(local_time, '%Y-%m-%d--%H-%M-%S') = texts[1]
)
SELECT line_id, site_id, local_time, instants[1] AS time, len(instants) = 2 AS ambiguous,
       texts[2] AS device_id, texts[3]::DECIMAL(7, 2) AS celsius
FROM candidates
WHERE len(texts) = 3 AND len(instants) > 0
  AND regexp_full_match(texts[2], '[0-9a-f]{2}-[0-9a-f]{12}')
  AND regexp_full_match(texts[3], '0|-?[0-9]{0,5}\.[0-9]{2}')
