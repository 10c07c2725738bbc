SELECT site_id, seq, time, aussentemperatur
FROM readings
WHERE time BETWEEN TIMESTAMPTZ '2025-03-31 17:00:00+00' AND TIMESTAMPTZ '2025-03-31 23:00:00+00'
ORDER BY site_id, time, seq
