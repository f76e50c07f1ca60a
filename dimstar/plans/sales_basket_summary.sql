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
)
SELECT txn_id, arg_min_null(store_code, (sold_at, line_no, line_id)) AS store_code, min(sold_at) AS started_at,
       CAST(count(*) AS BIGINT) AS line_count, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(cents) AS DECIMAL(18,2)) AS basket_amount
FROM accepted GROUP BY txn_id
