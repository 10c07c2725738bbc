WITH decoded AS (
    SELECT *, (words[1]::BIGINT * 65536 + words[2])::UINTEGER::BIT::FLOAT::DOUBLE AS number
    FROM register_frames
)
SELECT site_id, seq, time, d.meter, address, quantity || '_' || m.meter AS channel,
       CASE WHEN number IS NULL THEN 'short'
            WHEN isnan(number) THEN 'nan'
            WHEN isinf(number) THEN 'infinite'
            ELSE 'ok' END AS status,
       if(isfinite(number), number, NULL) AS value
FROM decoded d
LEFT JOIN registers USING (address)
LEFT JOIN meters m ON m.meter = d.meter
