SELECT 'pos_lines' AS fact, 'product' AS dimension,
       CAST(count(*) FILTER (WHERE nullif(upper(trim(product_code)), '') IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL)) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE nullif(upper(trim(product_code)), '') IS NOT NULL AND nullif(upper(trim(product_code)), '') NOT IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL)) AS BIGINT) AS orphan,
       CAST(count(*) FILTER (WHERE nullif(upper(trim(product_code)), '') IS NULL) AS BIGINT) AS null_key
FROM (SELECT DISTINCT * FROM pos_lines)
UNION ALL
SELECT 'pos_lines' AS fact, 'store' AS dimension,
       CAST(count(*) FILTER (WHERE nullif(upper(trim(store_code)), '') IN (SELECT upper(trim(store_code)) FROM stores WHERE store_code IS NOT NULL)) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE nullif(upper(trim(store_code)), '') IS NOT NULL AND nullif(upper(trim(store_code)), '') NOT IN (SELECT upper(trim(store_code)) FROM stores WHERE store_code IS NOT NULL)) AS BIGINT) AS orphan,
       CAST(count(*) FILTER (WHERE nullif(upper(trim(store_code)), '') IS NULL) AS BIGINT) AS null_key
FROM (SELECT DISTINCT * FROM pos_lines)
UNION ALL
SELECT 'pos_lines' AS fact, 'customer' AS dimension,
       CAST(count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM customer_changes WHERE customer_id IS NOT NULL)) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_changes WHERE customer_id IS NOT NULL)) AS BIGINT) AS orphan,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_key
FROM (SELECT DISTINCT * FROM pos_lines)
UNION ALL
SELECT 'stock_moves' AS fact, 'product' AS dimension,
       CAST(count(*) FILTER (WHERE nullif(upper(trim(product_code)), '') IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL)) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE nullif(upper(trim(product_code)), '') IS NOT NULL AND nullif(upper(trim(product_code)), '') NOT IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL)) AS BIGINT) AS orphan,
       CAST(count(*) FILTER (WHERE nullif(upper(trim(product_code)), '') IS NULL) AS BIGINT) AS null_key
FROM (SELECT DISTINCT * FROM stock_moves)
UNION ALL
SELECT 'stock_moves' AS fact, 'store' AS dimension,
       CAST(count(*) FILTER (WHERE nullif(upper(trim(store_code)), '') IN (SELECT upper(trim(store_code)) FROM stores WHERE store_code IS NOT NULL)) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE nullif(upper(trim(store_code)), '') IS NOT NULL AND nullif(upper(trim(store_code)), '') NOT IN (SELECT upper(trim(store_code)) FROM stores WHERE store_code IS NOT NULL)) AS BIGINT) AS orphan,
       CAST(count(*) FILTER (WHERE nullif(upper(trim(store_code)), '') IS NULL) AS BIGINT) AS null_key
FROM (SELECT DISTINCT * FROM stock_moves)
UNION ALL
SELECT 'order_lines' AS fact, 'product' AS dimension,
       CAST(count(*) FILTER (WHERE nullif(upper(trim(product_code)), '') IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL)) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE nullif(upper(trim(product_code)), '') IS NOT NULL AND nullif(upper(trim(product_code)), '') NOT IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL)) AS BIGINT) AS orphan,
       CAST(count(*) FILTER (WHERE nullif(upper(trim(product_code)), '') IS NULL) AS BIGINT) AS null_key
FROM (SELECT DISTINCT * FROM order_lines)
UNION ALL
SELECT 'order_headers' AS fact, 'store' AS dimension,
       CAST(count(*) FILTER (WHERE nullif(upper(trim(store_code)), '') IN (SELECT upper(trim(store_code)) FROM stores WHERE store_code IS NOT NULL)) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE nullif(upper(trim(store_code)), '') IS NOT NULL AND nullif(upper(trim(store_code)), '') NOT IN (SELECT upper(trim(store_code)) FROM stores WHERE store_code IS NOT NULL)) AS BIGINT) AS orphan,
       CAST(count(*) FILTER (WHERE nullif(upper(trim(store_code)), '') IS NULL) AS BIGINT) AS null_key
FROM (SELECT DISTINCT * FROM order_headers)
UNION ALL
SELECT 'order_headers' AS fact, 'customer' AS dimension,
       CAST(count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM customer_changes WHERE customer_id IS NOT NULL)) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_changes WHERE customer_id IS NOT NULL)) AS BIGINT) AS orphan,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_key
FROM (SELECT DISTINCT * FROM order_headers)
UNION ALL
SELECT 'promo_windows' AS fact, 'product' AS dimension,
       CAST(count(*) FILTER (WHERE nullif(upper(trim(product_code)), '') IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL)) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE nullif(upper(trim(product_code)), '') IS NOT NULL AND nullif(upper(trim(product_code)), '') NOT IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL)) AS BIGINT) AS orphan,
       CAST(count(*) FILTER (WHERE nullif(upper(trim(product_code)), '') IS NULL) AS BIGINT) AS null_key
FROM (SELECT DISTINCT * FROM promo_windows)
