SELECT site_id, seq, time, vorlauftemperatur, timezone('Europe/Berlin', time) AS local_time,
       local_time::DATE AS local_date, hour(local_time)::INT AS local_hour,
       day(local_time)::INT AS day_of_month
FROM readings
