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
)
SELECT * FROM v2
