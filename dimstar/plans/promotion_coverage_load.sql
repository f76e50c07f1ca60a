WITH cov AS (
  SELECT DISTINCT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, product_code, promo_code
  FROM (
    SELECT upper(trim(product_code)) AS product_code, promo_code,
           CAST(unnest(generate_series(starts_on, coalesce(ends_on, DATE '2026-06-30'), INTERVAL 1 DAY)) AS DATE) AS d
    FROM promo_windows
    WHERE coalesce(ends_on, DATE '2026-06-30') >= starts_on
      AND upper(trim(product_code)) IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL)
  )
)
SELECT * FROM cov
