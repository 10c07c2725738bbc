WITH fields AS (
    SELECT line_id, site_id, string_split(line, ',') AS texts,
           try_strptime(texts[1], '%Y-%m-%d %H:%M:%S') AS utc,
           [try_cast(text AS DOUBLE) FOR text IN texts[2:]] AS v
    FROM export_lines
), valid AS (
    SELECT line_id, site_id, timezone('UTC', utc) AS time, v
    FROM fields
    WHERE len(texts) IN (34, 40)
      AND strftime(utc, '%Y-%m-%d %H:%M:%S') = texts[1] AND year(utc) BETWEEN 1 AND 9999
      AND list_bool_and([
          text = '\N' OR (regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                          AND coalesce(isfinite(try_cast(text AS DOUBLE)), false))
          FOR text IN texts[2:]])
)
SELECT DISTINCT site_id, 'stored' AS origin, seq AS origin_id, time,
       aussentemperatur, heizungsraum, total_energy_1, total_energy_2
FROM readings
UNION ALL
SELECT site_id, 'export', line_id, time, v[1], v[36], v[15], v[30]
FROM valid ANTI JOIN readings USING (site_id, time)
QUALIFY line_id = min(line_id) OVER (PARTITION BY site_id, time)
