SELECT * REPLACE (
    if(readings.delta_time < 30, NULL, delta_time) AS delta_time,
    if(readings.delta_time < 30, NULL, delta_total_energy_1) AS delta_total_energy_1,
    if(readings.delta_time < 30, NULL, delta_total_energy_2) AS delta_total_energy_2)
FROM readings
