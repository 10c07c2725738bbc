WITH decoded AS (
    SELECT *, (words[1]::BIGINT * 65536 + words[2])::UINTEGER::BIT::FLOAT::DOUBLE AS number
    FROM register_frames
)
SELECT site_id, seq, meter, min(min(time)) OVER (PARTITION BY site_id, seq, meter) AS time,
       quantity, max(number) AS value
FROM decoded JOIN registers USING (address) JOIN meters USING (meter)
WHERE isfinite(number)
GROUP BY site_id, seq, meter, quantity
