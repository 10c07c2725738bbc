WITH decoded AS (
    SELECT *, (words[1]::BIGINT * 65536 + words[2])::UINTEGER::BIT::FLOAT::DOUBLE AS number
    FROM register_frames
), sites AS (
    SELECT site_id, count(DISTINCT seq) AS polls FROM decoded GROUP BY site_id
), expected AS (
    SELECT *, unnest((SELECT list(address) FROM registers)) AS address
    FROM (SELECT *, unnest((SELECT list(meter) FROM meters)) AS meter FROM sites)
)
SELECT site_id, quantity || '_' || meter AS channel, polls, count(DISTINCT seq) AS answered,
       count(DISTINCT seq) FILTER (isfinite(number)) AS decoded,
       count(DISTINCT seq) FILTER (isfinite(number)) / polls AS read_rate
FROM expected
JOIN registers USING (address)
LEFT JOIN decoded USING (site_id, meter, address)
GROUP BY site_id, channel, polls
