WITH decoded AS (
    SELECT *, (words[1]::BIGINT * 65536 + words[2])::UINTEGER::BIT::FLOAT::DOUBLE AS number
    FROM register_frames
)
SELECT site_id, seq, to_timestamp(floor(epoch(time))) AS time, 'total_power_1' AS channel,
       if(isfinite(number), number, NULL) AS value
FROM decoded JOIN registers USING (address)
WHERE quantity = 'total_power' AND meter = 1
