SELECT site_id, seq, time, aussentemperatur
FROM readings
WHERE epoch(time) >= (SELECT epoch(max(time)) FROM readings) - 6 * 3600
