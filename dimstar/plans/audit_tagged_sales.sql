WITH accepted AS (
  SELECT l.*, upper(trim(l.store_code)) AS sc, upper(trim(l.product_code)) AS pc,
         CAST(l.sold_at AT TIME ZONE 'UTC' AS DATE) AS sale_date, CAST(l.amount AS DECIMAL(10,2)) AS cents
  FROM (SELECT DISTINCT * FROM pos_lines) l
  WHERE l.quantity IS NOT NULL AND upper(trim(l.product_code)) IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL) AND upper(trim(l.store_code)) IN (SELECT upper(trim(store_code)) FROM stores WHERE store_code IS NOT NULL)
), cp AS (SELECT line_id, count(*) AS n FROM pos_lines GROUP BY line_id)
SELECT a.line_id, a.source_file, a.loaded_at,
       CAST(date_diff('day', a.sale_date, CAST(a.loaded_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS lateness_days,
       CAST(cp.n AS INTEGER) AS copies,
       date_diff('day', a.sale_date, CAST(a.loaded_at AT TIME ZONE 'UTC' AS DATE)) > 1 AS is_late
FROM accepted a JOIN cp USING (line_id)
