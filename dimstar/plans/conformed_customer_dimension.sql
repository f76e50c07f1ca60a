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
SELECT customer_id, CAST(source_rank AS INTEGER) AS source_rank, state, segment
FROM m QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY source_rank) = 1
