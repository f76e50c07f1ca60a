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
), active AS (
  SELECT DISTINCT customer_id, year(sale_date) * 4 + quarter(sale_date) - 1 AS q FROM accepted WHERE customer_id IS NOT NULL
), cohorts AS (
  SELECT customer_id, q, min(q) OVER (PARTITION BY customer_id) AS cohort FROM active
), sizes AS (
  SELECT cohort, count(DISTINCT customer_id) AS size FROM cohorts GROUP BY cohort
)
SELECT CAST(cohort // 4 AS INTEGER) AS cohort_year, CAST(cohort % 4 + 1 AS INTEGER) AS cohort_quarter,
       CAST(q - cohort AS INTEGER) AS quarters_since, count(*) AS customers, count(*) / any_value(size) AS retention
FROM cohorts JOIN sizes USING (cohort)
GROUP BY cohort, q
