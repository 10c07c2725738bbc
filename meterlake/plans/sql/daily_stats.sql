SELECT site_id, timezone('Europe/Berlin', time)::DATE AS local_date, count(*) AS n,
       avg(aussentemperatur) AS outdoor_mean, avg(heizungsraum) AS boiler_room_mean,
       min(total_energy_1) AS energy_min, max(total_energy_1) AS energy_max,
       energy_max - energy_min AS kwh
FROM readings
GROUP BY site_id, local_date
