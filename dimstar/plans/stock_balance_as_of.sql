WITH mv AS (
  SELECT DISTINCT move_id, upper(trim(store_code)) AS store_code, upper(trim(product_code)) AS product_code,
         move_type, quantity, moved_at, loaded_at,
         CAST(date_trunc('week', CAST(moved_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS ws
  FROM stock_moves
  WHERE quantity IS NOT NULL
    AND upper(trim(product_code)) IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL)
    AND upper(trim(store_code)) IN (SELECT upper(trim(store_code)) FROM stores WHERE store_code IS NOT NULL)
)
SELECT store_code, product_code, CAST(sum(quantity) AS BIGINT) AS on_hand, CAST(count(*) AS BIGINT) AS move_count,
       max(moved_at) AS last_moved_at
FROM mv WHERE moved_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' GROUP BY 1, 2
