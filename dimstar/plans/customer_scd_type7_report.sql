WITH eff AS (
  SELECT * FROM (SELECT DISTINCT * FROM customer_changes)
  QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
), w AS (
  SELECT *, lag(op) OVER o AS p_op,
         (city IS DISTINCT FROM lag(city) OVER o) OR (state IS DISTINCT FROM lag(state) OVER o)
         OR (segment IS DISTINCT FROM lag(segment) OVER o) OR (loyalty_tier IS DISTINCT FROM lag(loyalty_tier) OVER o) AS diff
  FROM eff WINDOW o AS (PARTITION BY customer_id ORDER BY changed_at, change_id)
),
b AS (
  SELECT *, (op <> 'D' AND (p_op IS NULL OR p_op = 'D' OR diff)) AS is_start FROM w
),
bb AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) AS valid_to
  FROM b WHERE is_start OR op = 'D'
),
v2 AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id, changed_at) AS BIGINT) AS customer_key, customer_id,
         city, state, segment, loyalty_tier, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
  FROM bb WHERE is_start
), accepted AS (
  SELECT l.line_id, l.txn_id, l.sold_at, CAST(l.sold_at AT TIME ZONE 'UTC' AS DATE) AS sale_date,
         upper(trim(l.store_code)) AS store_code, upper(trim(l.product_code)) AS product_code,
         l.customer_id, l.quantity, CAST(l.amount AS DECIMAL(10,2)) AS cents
  FROM (SELECT DISTINCT * FROM pos_lines) l
  WHERE l.quantity IS NOT NULL
    AND upper(trim(l.product_code)) IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL)
    AND upper(trim(l.store_code)) IN (SELECT upper(trim(store_code)) FROM stores WHERE store_code IS NOT NULL)
), l AS (SELECT * FROM accepted WHERE customer_id IS NOT NULL),
was AS (
  SELECT v.segment, CAST(sum(l.cents) AS DECIMAL(18,2)) AS rev FROM l LEFT JOIN v2 v
    ON l.customer_id = v.customer_id AND v.valid_from <= l.sold_at AND (v.valid_to IS NULL OR l.sold_at < v.valid_to)
  GROUP BY v.segment
), latest AS (SELECT customer_id, arg_max_null(segment, valid_from) AS segment FROM v2 GROUP BY customer_id),
isnow AS (
  SELECT latest.segment, CAST(sum(l.cents) AS DECIMAL(18,2)) AS rev FROM l LEFT JOIN latest USING (customer_id)
  GROUP BY latest.segment
)
SELECT coalesce(was.segment, isnow.segment) AS segment,
       coalesce(was.rev, CAST(0 AS DECIMAL(18,2))) AS as_was_revenue,
       coalesce(isnow.rev, CAST(0 AS DECIMAL(18,2))) AS as_is_revenue
FROM was FULL OUTER JOIN isnow ON was.segment IS NOT DISTINCT FROM isnow.segment
