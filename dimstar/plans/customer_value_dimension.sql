WITH eff AS (
  SELECT * FROM (SELECT DISTINCT * FROM customer_changes)
  QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
), t1 AS (
  SELECT u.customer_id, u.full_name, u.email, u.city, u.state, u.segment, u.loyalty_tier, u.birth_year,
         u.annual_income, (la.op = 'D') AS is_deleted, u.changed_at AS updated_at
  FROM (SELECT * FROM eff WHERE op <> 'D' QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1) u
  JOIN (SELECT * FROM eff QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1) la
    USING (customer_id)
), m AS (
  SELECT customer_id, 1 AS source_rank, state, segment FROM t1
  UNION ALL
  SELECT customer_id, 2, arg_max_null(upper(trim(ship_state)), (ordered_at, order_id)), NULL
  FROM (SELECT DISTINCT * FROM order_headers) WHERE customer_id IS NOT NULL GROUP BY customer_id
  UNION ALL
  SELECT DISTINCT customer_id, 3, NULL, NULL FROM pos_lines WHERE customer_id IS NOT NULL
)
, customers AS (
  SELECT customer_id, segment FROM m QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY source_rank) = 1
), bought AS (
  SELECT 'till' AS channel, l.customer_id, l.txn_id AS purchase, l.sold_at AS bought_at, s.currency, CAST(l.amount AS DECIMAL(10,2)) AS amount
  FROM (SELECT DISTINCT * FROM pos_lines) l JOIN stores s ON upper(trim(l.store_code)) = upper(trim(s.store_code))
  WHERE l.quantity IS NOT NULL
    AND upper(trim(l.product_code)) IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL)
  UNION ALL
  SELECT 'web', h.customer_id, h.order_id, h.ordered_at, h.currency, coalesce(l.quantity * CAST(l.unit_price AS DECIMAL(10,2)), 0)
  FROM (SELECT DISTINCT * FROM order_headers) h LEFT JOIN (SELECT DISTINCT * FROM order_lines) l USING (order_id)
), priced AS (
  SELECT b.*, b.amount * CASE WHEN b.currency = 'ALD' THEN 1 ELSE CAST(r.rate_to_ald AS DECIMAL(12,8)) END AS value
  FROM (SELECT *, CAST(bought_at AT TIME ZONE 'UTC' AS DATE) AS day FROM bought) b
  ASOF LEFT JOIN (SELECT DISTINCT * FROM fx_rates) r ON b.currency = r.currency AND b.day >= r.rate_date
), sums AS (
  SELECT customer_id, channel, count(DISTINCT purchase) AS n, min(bought_at) AS first_at, max(bought_at) AS last_at,
         CASE WHEN count(*) = count(value) THEN CAST(sum(value) AS DECIMAL(18,2)) END AS value
  FROM priced GROUP BY 1, 2
)
SELECT c.customer_id, c.segment, coalesce(t.n, 0) AS receipts,
       CASE WHEN t.n IS NULL THEN CAST(0 AS DECIMAL(18,2)) ELSE t.value END AS till_value, coalesce(w.n, 0) AS web_orders,
       CASE WHEN w.n IS NULL THEN CAST(0 AS DECIMAL(18,2)) ELSE w.value END AS web_value,
       least(t.first_at, w.first_at) AS first_purchase_at, greatest(t.last_at, w.last_at) AS last_purchase_at
FROM customers c
LEFT JOIN sums t ON t.customer_id = c.customer_id AND t.channel = 'till'
LEFT JOIN sums w ON w.customer_id = c.customer_id AND w.channel = 'web'
