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
), pairs AS (SELECT store_code, product_code, min(ws) AS first_ws FROM wk GROUP BY 1, 2),
lastw AS (SELECT max(ws) AS last_ws FROM wk),
spine AS (
  SELECT p.store_code, p.product_code, CAST(unnest(generate_series(p.first_ws, l.last_ws, INTERVAL 7 DAY)) AS DATE) AS ws
  FROM pairs p, lastw l
),
dense AS (
  SELECT CAST(isoyear(s.ws) * 100 + week(s.ws) AS INTEGER) AS week_key, s.store_code, s.product_code,
         CAST(sum(coalesce(w.net, 0)) OVER (PARTITION BY s.store_code, s.product_code ORDER BY s.ws) AS BIGINT) AS quantity_on_hand,
         CAST(coalesce(w.sold, 0) AS BIGINT) AS quantity_sold_wtd, CAST(coalesce(w.rec, 0) AS BIGINT) AS quantity_received_wtd
  FROM spine s LEFT JOIN wk w USING (store_code, product_code, ws)
), c AS (
  SELECT upper(trim(product_code)) AS product_code, array_to_string(list_transform(string_split(lower(trim(category)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS category FROM products
), t AS (
  SELECT category, week_key, sum(quantity_sold_wtd) AS sold, sum(quantity_received_wtd) AS rec, sum(quantity_on_hand) AS total
  FROM dense JOIN c USING (product_code) GROUP BY 1, 2
)
SELECT category, CAST(week_key // 100 AS INTEGER) AS week_year, CAST(sum(sold) AS BIGINT) AS units_sold,
       CAST(sum(rec) AS BIGINT) AS units_received, CAST(arg_max_null(total, week_key) AS BIGINT) AS closing_on_hand,
       CAST(avg(total) AS DOUBLE) AS avg_on_hand
FROM t GROUP BY 1, 2
