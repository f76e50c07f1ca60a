WITH accepted AS (
  SELECT l.*, upper(trim(l.store_code)) AS sc, upper(trim(l.product_code)) AS pc,
         CAST(l.sold_at AT TIME ZONE 'UTC' AS DATE) AS sale_date, CAST(l.amount AS DECIMAL(10,2)) AS cents
  FROM (SELECT DISTINCT * FROM pos_lines) l
  WHERE l.quantity IS NOT NULL AND upper(trim(l.product_code)) IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL) AND upper(trim(l.store_code)) IN (SELECT upper(trim(store_code)) FROM stores WHERE store_code IS NOT NULL)
), mv AS (
  SELECT DISTINCT move_id, upper(trim(product_code)) AS pc, move_type, quantity, moved_at FROM stock_moves
  WHERE quantity IS NOT NULL AND upper(trim(product_code)) IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL) AND upper(trim(store_code)) IN (SELECT upper(trim(store_code)) FROM stores WHERE store_code IS NOT NULL)
), cat AS (SELECT upper(trim(product_code)) AS pc, array_to_string(list_transform(string_split(lower(trim(category)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS category FROM products),
till AS (
  SELECT CAST(year(a.sale_date) * 100 + month(a.sale_date) AS INTEGER) AS month, cat.category,
         CAST(sum(a.quantity) AS BIGINT) AS till_units, CAST(sum(a.cents) AS DECIMAL(18,2)) AS till_revenue
  FROM accepted a JOIN cat USING (pc) GROUP BY 1, 2
), web AS (
  SELECT CAST(year(CAST(h.ordered_at AT TIME ZONE 'UTC' AS DATE)) * 100 + month(CAST(h.ordered_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS month,
         cat.category, CAST(sum(l.quantity) AS BIGINT) AS web_units
  FROM (SELECT DISTINCT order_id, line_no, upper(trim(product_code)) AS pc, quantity FROM order_lines) l
  JOIN (SELECT DISTINCT order_id, ordered_at FROM order_headers) h USING (order_id) JOIN cat USING (pc) GROUP BY 1, 2
), rec AS (
  SELECT CAST(year(CAST(moved_at AT TIME ZONE 'UTC' AS DATE)) * 100 + month(CAST(moved_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS month,
         cat.category, CAST(sum(quantity) AS BIGINT) AS received_units
  FROM mv JOIN cat USING (pc) WHERE move_type = 'receipt' GROUP BY 1, 2
), k AS (SELECT month, category FROM till UNION SELECT month, category FROM web UNION SELECT month, category FROM rec)
SELECT k.month, k.category, coalesce(till.till_units, 0) AS till_units,
       coalesce(till.till_revenue, CAST(0 AS DECIMAL(18,2))) AS till_revenue,
       coalesce(web.web_units, 0) AS web_units, coalesce(rec.received_units, 0) AS received_units
FROM k LEFT JOIN till ON till.month = k.month AND till.category IS NOT DISTINCT FROM k.category
       LEFT JOIN web ON web.month = k.month AND web.category IS NOT DISTINCT FROM k.category
       LEFT JOIN rec ON rec.month = k.month AND rec.category IS NOT DISTINCT FROM k.category
