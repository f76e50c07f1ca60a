WITH cov AS (
  SELECT DISTINCT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, product_code, promo_code
  FROM (
    SELECT upper(trim(product_code)) AS product_code, promo_code,
           CAST(unnest(generate_series(starts_on, coalesce(ends_on, DATE '2026-06-30'), INTERVAL 1 DAY)) AS DATE) AS d
    FROM promo_windows
    WHERE coalesce(ends_on, DATE '2026-06-30') >= starts_on
      AND upper(trim(product_code)) IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL)
  )

), sold AS (
  SELECT product_code, day, sum(quantity) AS units
  FROM (SELECT DISTINCT line_id, upper(trim(product_code)) AS product_code, CAST(sold_at AT TIME ZONE 'UTC' AS DATE) AS day, quantity
        FROM pos_lines
        WHERE quantity IS NOT NULL
          AND upper(trim(product_code)) IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL)
          AND upper(trim(store_code)) IN (SELECT upper(trim(store_code)) FROM stores WHERE store_code IS NOT NULL))
  GROUP BY 1, 2
), days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM sold
), calendar AS (
  SELECT product_code, day, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key, coalesce(units, 0) AS units
  FROM (SELECT DISTINCT product_code FROM cov) CROSS JOIN days LEFT JOIN sold USING (product_code, day)
), baselines AS (
  SELECT product_code, avg(units) AS baseline
  FROM calendar ANTI JOIN cov USING (product_code, date_key) GROUP BY 1
), sums AS (
  SELECT promo_code, count(*) AS eligible_days, CAST(coalesce(sum(units) FILTER (baseline IS NOT NULL), 0) AS BIGINT) AS promo_units,
         coalesce(sum(baseline), 0.0::DOUBLE) AS expected_units
  FROM cov JOIN calendar USING (product_code, date_key) LEFT JOIN baselines USING (product_code)
  GROUP BY 1
)
SELECT *, CASE WHEN expected_units > 0 THEN promo_units / expected_units END AS lift FROM sums
