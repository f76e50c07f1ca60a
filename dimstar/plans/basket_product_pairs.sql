WITH accepted AS (
  SELECT l.line_id, l.txn_id, l.line_no, l.sold_at,
         CAST(l.sold_at AT TIME ZONE 'UTC' AS DATE) AS sale_date,
         upper(trim(l.store_code)) AS store_code,
         upper(trim(l.product_code)) AS product_code,
         l.customer_id, l.promo_code, l.quantity, l.unit_price, l.discount_amount, l.amount,
         CAST(l.amount AS DECIMAL(10,2)) AS cents, l.source_file, l.loaded_at
  FROM (SELECT DISTINCT * FROM pos_lines) l
  WHERE l.quantity IS NOT NULL
    AND upper(trim(l.product_code)) IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL)
    AND upper(trim(l.store_code)) IN (SELECT upper(trim(store_code)) FROM stores WHERE store_code IS NOT NULL)
), items AS (
  SELECT DISTINCT txn_id, product_code FROM accepted WHERE quantity > 0
), held AS (
  SELECT product_code, count(*) AS n FROM items GROUP BY product_code
), pairs AS (
  SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS receipts_together
  FROM items a JOIN items b ON a.txn_id = b.txn_id AND a.product_code < b.product_code
  GROUP BY ALL
)
SELECT product_a, product_b, receipts_together, a.n AS receipts_a, b.n AS receipts_b,
       CAST(receipts_together AS DOUBLE) * (SELECT count(DISTINCT txn_id) FROM items) / (a.n * b.n) AS lift
FROM pairs JOIN held a ON a.product_code = product_a JOIN held b ON b.product_code = product_b
