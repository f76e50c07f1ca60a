WITH cov AS (
  SELECT DISTINCT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, product_code, promo_code
  FROM (
    SELECT upper(trim(product_code)) AS product_code, promo_code,
           CAST(unnest(generate_series(starts_on, coalesce(ends_on, DATE '2026-06-30'), INTERVAL 1 DAY)) AS DATE) AS d
    FROM promo_windows
    WHERE coalesce(ends_on, DATE '2026-06-30') >= starts_on
      AND upper(trim(product_code)) IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL)
  )
), acc AS (
  SELECT DISTINCT l.line_id, upper(trim(l.product_code)) AS product_code,
         CAST(strftime(CAST(l.sold_at AT TIME ZONE 'UTC' AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
         CAST(l.amount AS DECIMAL(10,2)) AS cents
  FROM pos_lines l
  WHERE l.quantity IS NOT NULL
    AND upper(trim(l.product_code)) IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL)
    AND upper(trim(l.store_code)) IN (SELECT upper(trim(store_code)) FROM stores WHERE store_code IS NOT NULL)
), sold AS (SELECT DISTINCT date_key, product_code FROM acc)
SELECT promo_code, CAST(count(*) AS BIGINT) AS eligible_days,
       CAST(count(*) FILTER (WHERE sold.date_key IS NOT NULL) AS BIGINT) AS sold_days,
       CAST(count(*) FILTER (WHERE sold.date_key IS NULL) AS BIGINT) AS unsold_days
FROM cov LEFT JOIN sold USING (date_key, product_code) GROUP BY promo_code
