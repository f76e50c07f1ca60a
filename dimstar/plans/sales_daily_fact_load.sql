WITH accepted AS (
  SELECT l.*, upper(trim(l.store_code)) AS sc, upper(trim(l.product_code)) AS pc,
         CAST(l.sold_at AT TIME ZONE 'UTC' AS DATE) AS sale_date, CAST(l.amount AS DECIMAL(10,2)) AS cents
  FROM (SELECT DISTINCT * FROM pos_lines) l
  WHERE l.quantity IS NOT NULL AND upper(trim(l.product_code)) IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL) AND upper(trim(l.store_code)) IN (SELECT upper(trim(store_code)) FROM stores WHERE store_code IS NOT NULL)
), dp AS (SELECT row_number() OVER (ORDER BY product_code) AS product_key, upper(trim(product_code)) AS pc FROM products),
ds AS (SELECT row_number() OVER (ORDER BY store_code) AS store_key, upper(trim(store_code)) AS sc FROM stores)
SELECT CAST(strftime(a.sale_date, '%Y%m%d') AS INTEGER) AS date_key, CAST(dp.product_key AS BIGINT) AS product_key,
       CAST(ds.store_key AS BIGINT) AS store_key, CAST(sum(a.quantity) AS BIGINT) AS quantity_sold,
       CAST(sum(a.cents) AS DECIMAL(18,2)) AS sales_amount
FROM accepted a JOIN dp USING (pc) JOIN ds USING (sc) GROUP BY 1, 2, 3
