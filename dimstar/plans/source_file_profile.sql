SELECT source_file, CAST(count(*) AS BIGINT) AS raw_rows, CAST(count(DISTINCT line_id) AS BIGINT) AS distinct_lines,
       CAST(count(*) - count(DISTINCT line_id) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE product_code IS NULL OR trim(product_code) = '') AS BIGINT) AS null_product,
       CAST(count(*) FILTER (WHERE NOT (product_code IS NULL OR trim(product_code) = '') AND upper(trim(product_code)) NOT IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL)) AS BIGINT) AS unknown_product,
       CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_quantity,
       min(sold_at) AS first_sold_at, max(loaded_at) AS last_loaded_at
FROM pos_lines GROUP BY source_file
