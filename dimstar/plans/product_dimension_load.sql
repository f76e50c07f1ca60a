SELECT CAST(row_number() OVER (ORDER BY product_code) AS BIGINT) AS product_key, product_code, product_name,
       array_to_string(list_transform(string_split(lower(trim(category)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS category, subcategory, department, brand,
       CAST(list_price AS DECIMAL(10,2)) AS list_price, is_active
FROM products
