WITH mv AS (
  SELECT DISTINCT move_id, upper(trim(store_code)) AS store_code, upper(trim(product_code)) AS product_code,
         move_type, quantity, moved_at, loaded_at,
         CAST(date_trunc('week', CAST(moved_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS ws
  FROM stock_moves
  WHERE quantity IS NOT NULL
    AND upper(trim(product_code)) IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL)
    AND upper(trim(store_code)) IN (SELECT upper(trim(store_code)) FROM stores WHERE store_code IS NOT NULL)
), wk AS (
  SELECT store_code, product_code, ws, sum(quantity) AS net,
         sum(CASE WHEN move_type = 'receipt' THEN quantity ELSE 0 END) AS rec,
         -sum(CASE WHEN move_type = 'sale' THEN quantity ELSE 0 END) AS sold
  FROM mv GROUP BY 1, 2, 3
), snap AS (
  SELECT CAST(isoyear(a.ws) * 100 + week(a.ws) AS INTEGER) AS week_key, a.store_code, a.product_code,
         CAST(sum(a.net) OVER (PARTITION BY a.store_code, a.product_code ORDER BY a.ws) AS BIGINT) AS quantity_on_hand,
         CAST(coalesce(n.rec, 0) AS BIGINT) AS quantity_on_order,
         CAST(a.sold AS BIGINT) AS quantity_sold_wtd, CAST(a.rec AS BIGINT) AS quantity_received_wtd
  FROM wk a LEFT JOIN wk n
    ON n.store_code = a.store_code AND n.product_code = a.product_code AND n.ws = a.ws + INTERVAL 7 DAY
), pn AS (SELECT upper(trim(product_code)) AS product_code, product_name FROM products)
SELECT product_name, CAST(sum(quantity_on_hand) AS BIGINT) AS total_on_hand
FROM snap JOIN pn USING (product_code) WHERE week_key = 202625 GROUP BY product_name
