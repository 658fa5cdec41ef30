SELECT obs_date AS wx_date, if(isnan(prcp), NULL, prcp) AS prcp, tmax, tmin,
       if(prcp > 0.1::DOUBLE AND NOT isnan(prcp), 1, 0) AS is_rainy,
       try_cast(tmax::BIGINT - tmin AS INT) AS temp_range
FROM weather_daily
