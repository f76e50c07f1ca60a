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
), c AS (
  SELECT customer_id, CAST(year(sale_date) AS INTEGER) AS year, CAST(quarter(sale_date) AS INTEGER) AS quarter,
         CAST(count(DISTINCT txn_id) AS BIGINT) AS receipts, CAST(sum(cents) AS DECIMAL(18,2)) AS revenue
  FROM accepted WHERE customer_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT customer_id, year, quarter, receipts, revenue,
       CASE WHEN receipts >= 6 THEN 'frequent' WHEN receipts >= 2 THEN 'regular' ELSE 'single' END AS frequency_tag,
       CASE WHEN revenue >= 500 THEN 'high' WHEN revenue >= 100 THEN 'medium' ELSE 'low' END AS spend_tag
FROM c
