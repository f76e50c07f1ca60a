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
), s AS (SELECT upper(trim(store_code)) AS store_code, array_to_string(list_transform(string_split(lower(trim(region)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS region, country, state, time_zone, currency, unit_id FROM stores), priced AS (
  SELECT a.store_code, CAST(year(a.sale_date) * 100 + month(a.sale_date) AS INTEGER) AS month, s.currency, a.cents,
         CASE WHEN s.currency = 'ALD' THEN 1.0 ELSE
           (SELECT arg_max_null(r.rate_to_ald, r.rate_date) FROM fx_rates r
            WHERE r.currency = s.currency AND r.rate_date <= a.sale_date) END AS rate
  FROM accepted a JOIN s USING (store_code))
SELECT store_code, month, currency, CAST(sum(cents) AS DECIMAL(18,2)) AS local_revenue,
       CASE WHEN count(*) FILTER (WHERE rate IS NULL) > 0 THEN NULL
            ELSE sum(CAST(cents AS DOUBLE) * rate) END AS ald_revenue
FROM priced GROUP BY 1, 2, 3
