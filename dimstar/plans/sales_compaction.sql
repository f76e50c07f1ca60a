WITH accepted AS (
  SELECT l.*, upper(trim(l.store_code)) AS sc, upper(trim(l.product_code)) AS pc,
         CAST(l.sold_at AT TIME ZONE 'UTC' AS DATE) AS sale_date, CAST(l.amount AS DECIMAL(10,2)) AS cents
  FROM (SELECT DISTINCT * FROM pos_lines) l
  WHERE l.quantity IS NOT NULL AND upper(trim(l.product_code)) IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL) AND upper(trim(l.store_code)) IN (SELECT upper(trim(store_code)) FROM stores WHERE store_code IS NOT NULL)
)
SELECT line_id, txn_id, line_no, sold_at, sale_date, sc AS store_code, pc AS product_code, customer_id, promo_code, quantity,
       CAST(unit_price AS DECIMAL(10,2)) AS unit_price, CAST(discount_amount AS DECIMAL(10,2)) AS discount_amount,
       CAST(amount AS DECIMAL(10,2)) AS sales_amount, source_file, loaded_at
FROM accepted
