WITH mv AS (
  SELECT DISTINCT move_id, upper(trim(store_code)) AS store_code, upper(trim(product_code)) AS product_code,
         move_type, quantity, moved_at, loaded_at,
         CAST(date_trunc('week', CAST(moved_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS ws
  FROM stock_moves
  WHERE quantity IS NOT NULL
    AND upper(trim(product_code)) IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL)
    AND upper(trim(store_code)) IN (SELECT upper(trim(store_code)) FROM stores WHERE store_code IS NOT NULL)
),
ontime AS (SELECT * FROM mv WHERE loaded_at < (CAST(ws + INTERVAL 7 DAY AS TIMESTAMP) AT TIME ZONE 'UTC')),
wb AS (
  SELECT store_code, product_code, ws, sum(quantity) AS net,
         sum(CASE WHEN move_type = 'receipt' THEN quantity ELSE 0 END) AS rec,
         -sum(CASE WHEN move_type = 'sale' THEN quantity ELSE 0 END) AS sold
  FROM ontime GROUP BY 1, 2, 3
), wa AS (
  SELECT store_code, product_code, ws, sum(quantity) AS net,
         sum(CASE WHEN move_type = 'receipt' THEN quantity ELSE 0 END) AS rec,
         -sum(CASE WHEN move_type = 'sale' THEN quantity ELSE 0 END) AS sold
  FROM mv GROUP BY 1, 2, 3
), sb AS (
  SELECT CAST(isoyear(a.ws) * 100 + week(a.ws) AS INTEGER) AS week_key, a.store_code, a.product_code,
         CAST(sum(a.net) OVER (PARTITION BY a.store_code, a.product_code ORDER BY a.ws) AS BIGINT) AS quantity_on_hand,
         CAST(coalesce(n.rec, 0) AS BIGINT) AS quantity_on_order,
         CAST(a.sold AS BIGINT) AS quantity_sold_wtd, CAST(a.rec AS BIGINT) AS quantity_received_wtd
  FROM wb a LEFT JOIN wb n
    ON n.store_code = a.store_code AND n.product_code = a.product_code AND n.ws = a.ws + INTERVAL 7 DAY
), sa AS (
  SELECT CAST(isoyear(a.ws) * 100 + week(a.ws) AS INTEGER) AS week_key, a.store_code, a.product_code,
         CAST(sum(a.net) OVER (PARTITION BY a.store_code, a.product_code ORDER BY a.ws) AS BIGINT) AS quantity_on_hand,
         CAST(coalesce(n.rec, 0) AS BIGINT) AS quantity_on_order,
         CAST(a.sold AS BIGINT) AS quantity_sold_wtd, CAST(a.rec AS BIGINT) AS quantity_received_wtd
  FROM wa a LEFT JOIN wa n
    ON n.store_code = a.store_code AND n.product_code = a.product_code AND n.ws = a.ws + INTERVAL 7 DAY
)
SELECT coalesce(sb.week_key, sa.week_key) AS week_key, coalesce(sb.store_code, sa.store_code) AS store_code,
       coalesce(sb.product_code, sa.product_code) AS product_code,
       sb.quantity_on_hand AS on_hand_before, sa.quantity_on_hand AS on_hand_after,
       sb.quantity_sold_wtd AS sold_before, sa.quantity_sold_wtd AS sold_after,
       sb.quantity_received_wtd AS received_before, sa.quantity_received_wtd AS received_after
FROM sb FULL OUTER JOIN sa USING (week_key, store_code, product_code)
WHERE sb.quantity_on_hand IS DISTINCT FROM sa.quantity_on_hand OR sb.quantity_sold_wtd IS DISTINCT FROM sa.quantity_sold_wtd
   OR sb.quantity_received_wtd IS DISTINCT FROM sa.quantity_received_wtd
