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
),
p AS (SELECT upper(trim(product_code)) AS product_code, array_to_string(list_transform(string_split(lower(trim(category)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS category, department, product_name FROM products), received AS (
  SELECT upper(trim(product_code)) AS product_code, moved_at, arg_max(CAST(unit_cost AS DECIMAL(10,2)), move_id) AS unit_cost
  FROM stock_moves
  WHERE quantity IS NOT NULL AND move_type = 'receipt' AND unit_cost IS NOT NULL
    AND upper(trim(store_code)) IN (SELECT upper(trim(store_code)) FROM stores WHERE store_code IS NOT NULL)
  GROUP BY 1, 2
), costed AS (
  SELECT a.*, r.unit_cost
  FROM accepted a ASOF LEFT JOIN received r ON a.product_code = r.product_code AND a.sold_at >= r.moved_at
), sums AS (
  SELECT CAST(year(sale_date) * 100 + month(sale_date) AS INTEGER) AS month, p.category,
         CAST(coalesce(sum(cents) FILTER (unit_cost IS NOT NULL), 0) AS DECIMAL(18,2)) AS revenue,
         CAST(coalesce(sum(quantity * unit_cost), 0) AS DECIMAL(18,2)) AS cost,
         count(*) FILTER (unit_cost IS NULL) AS uncosted_lines
  FROM costed JOIN p USING (product_code)
  GROUP BY ALL
)
SELECT month, category, revenue, cost, CAST(revenue - cost AS DECIMAL(18,2)) AS gross_margin,
       CASE WHEN revenue <> 0 THEN CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_ratio, uncosted_lines
FROM sums
