SELECT CAST(row_number() OVER (ORDER BY store_code) AS BIGINT) AS store_key, store_code, store_name, store_type,
       city, state, array_to_string(list_transform(string_split(lower(trim(region)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS region, country, unit_id, time_zone, currency
FROM stores
