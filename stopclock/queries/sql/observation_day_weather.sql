-- uses: modeling_dataset, weather_window_ingest
SELECT trip_id, stop_sequence, route_short_name, m.observation_date_local, delay_minutes, is_delayed,
       w.observation_date_local IS NOT NULL AS has_weather, prcp, tmax, tmin,
       if(has_weather, if(prcp > 0.1::DOUBLE, 1, 0), NULL) AS is_rainy, tmax - tmin AS temp_range
FROM modeling_dataset m
LEFT JOIN weather_window_ingest w ON m.observation_date_local = w.observation_date_local
