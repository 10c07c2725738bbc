SELECT *
FROM readings
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY time DESC, seq DESC) = 1
