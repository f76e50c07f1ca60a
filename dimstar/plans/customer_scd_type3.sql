WITH eff AS (
  SELECT * FROM (SELECT DISTINCT * FROM customer_changes)
  QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
), u AS (
  SELECT *, lag(segment) OVER o AS prev, row_number() OVER o AS rn
  FROM eff WHERE op <> 'D' WINDOW o AS (PARTITION BY customer_id ORDER BY changed_at, change_id)
), c AS (
  SELECT customer_id, prev, changed_at FROM u WHERE rn > 1 AND segment IS DISTINCT FROM prev
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
), cur AS (
  SELECT customer_id, segment AS current_segment FROM u
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT cur.customer_id, cur.current_segment, c.prev AS previous_segment, c.changed_at AS segment_changed_at
FROM cur LEFT JOIN c USING (customer_id)
