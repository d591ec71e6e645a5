-- Every delivered weather row, in source column order.
SELECT city_id, weather_id, weather_date, time_num, city_name, city_findname, country, city_lat,
       city_lon, city_zoom, weather_main, weather_desc, weather_icon, temp_k, temp_min_k, temp_max_k,
       humidity_pct, pressure_hpa, cloud_pct, wind_speed, wind_deg, lang_index, lang_abbr, lang_link,
       lang_value, is_valid, error_reason, file_name, load_ts, row_hash, dup_count, is_duplicate,
       dup_rank, raw_record
FROM city_weather
