-- uses: labelled_timetable
SELECT stop_id, pickup_type, drop_off_type, route_id, service_id, trip_headsign, direction_id, bikes_allowed,
       wheelchair_accessible, route_short_name, route_long_name, route_type, COLUMNS('day$'), exception_added_count,
       exception_removed_count, has_exception, prcp, tmax, tmin, is_rainy, temp_range, speed_mph, occupancy_label,
       current_status_name,
       (isodow(start_date) - 1)::INT AS start_date_dayofweek, month(start_date)::INT AS start_date_month,
       (isodow(end_date) - 1)::INT AS end_date_dayofweek, month(end_date)::INT AS end_date_month,
       (isodow(wx_date) - 1)::INT AS wx_date_dayofweek, month(wx_date)::INT AS wx_date_month,
       is_delayed
FROM labelled_timetable
