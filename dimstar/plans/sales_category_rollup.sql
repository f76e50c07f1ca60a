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
), p AS (SELECT upper(trim(product_code)) AS product_code, array_to_string(list_transform(string_split(lower(trim(category)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS category, department, product_name FROM products)
SELECT p.category, CAST(sum(a.quantity) AS BIGINT) AS total_units,
       CAST(sum(a.cents) AS DECIMAL(18,2)) AS total_revenue
FROM accepted a JOIN p USING (product_code)
GROUP BY 1
ORDER BY total_revenue DESC, category NULLS FIRST
