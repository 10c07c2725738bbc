WITH decoded AS (
    SELECT *, (words[1]::BIGINT * 65536 + words[2])::UINTEGER::BIT::FLOAT::DOUBLE AS number
    FROM register_frames
)
SELECT site_id, seq, if(address = 20, 'Frequenz', 'Spannung') AS measurement, time, number AS value
FROM decoded
WHERE meter = 2 AND address IN (14, 20) AND isfinite(number)
