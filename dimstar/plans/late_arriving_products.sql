WITH refs AS (
  SELECT upper(trim(product_code)) AS c, sold_at AS seen, 'pos_lines' AS src FROM pos_lines
  UNION ALL SELECT upper(trim(product_code)), moved_at, 'stock_moves' FROM stock_moves
  UNION ALL SELECT upper(trim(product_code)), NULL, 'order_lines' FROM order_lines
  UNION ALL SELECT upper(trim(product_code)), NULL, 'promo_windows' FROM promo_windows
), codes AS (
  SELECT c, min(seen) AS first_seen_at, list_sort(list_distinct(list(src))) AS sources
  FROM refs WHERE c IS NOT NULL AND c <> '' AND c NOT IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL) GROUP BY c
)
SELECT CAST((SELECT count(*) FROM products) + row_number() OVER (ORDER BY c) AS BIGINT) AS product_key,
       c AS product_code, first_seen_at, sources
FROM codes
