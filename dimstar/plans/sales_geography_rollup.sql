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
), s AS (SELECT upper(trim(store_code)) AS store_code, array_to_string(list_transform(string_split(lower(trim(region)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS region, country, state, time_zone, currency, unit_id FROM stores)
SELECT CASE GROUPING(s.country, s.region, s.state, a.store_code)
         WHEN 0 THEN 'store' WHEN 1 THEN 'state' WHEN 3 THEN 'region' WHEN 7 THEN 'country' ELSE 'total' END AS level,
       s.country, s.region, s.state, a.store_code,
       CAST(sum(a.cents) AS DECIMAL(18,2)) AS revenue, CAST(count(DISTINCT a.store_code) AS BIGINT) AS store_count
FROM accepted a JOIN s USING (store_code)
GROUP BY ROLLUP (s.country, s.region, s.state, a.store_code)
