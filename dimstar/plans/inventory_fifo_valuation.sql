WITH moves AS (
  SELECT DISTINCT move_id, upper(trim(product_code)) AS product_code, move_type, quantity, moved_at,
         CAST(unit_cost AS DECIMAL(10,2)) AS unit_cost
  FROM stock_moves
  WHERE quantity IS NOT NULL
    AND upper(trim(product_code)) IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL)
    AND upper(trim(store_code)) IN (SELECT upper(trim(store_code)) FROM stores WHERE store_code IS NOT NULL)
), stock AS (
  SELECT product_code, CAST(sum(quantity) AS BIGINT) AS on_hand FROM moves GROUP BY 1 HAVING sum(quantity) > 0
), received AS (
  SELECT *, sum(quantity) OVER (PARTITION BY product_code ORDER BY moved_at DESC, move_id DESC) - quantity AS later
  FROM moves WHERE move_type = 'receipt' AND quantity > 0
), taken AS (
  SELECT product_code, unit_cost, moved_at, least(quantity, on_hand - later) AS units
  FROM received JOIN stock USING (product_code) WHERE later < on_hand
)
SELECT product_code, on_hand,
       CAST(on_hand - coalesce(sum(units) FILTER (unit_cost IS NOT NULL), 0) AS BIGINT) AS uncosted_units,
       CAST(coalesce(sum(units * unit_cost), 0) AS DECIMAL(18,2)) AS stock_value, min(moved_at) AS oldest_receipt_at
FROM stock LEFT JOIN taken USING (product_code)
GROUP BY product_code, on_hand
