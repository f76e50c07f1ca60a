WITH eff AS (
  SELECT * FROM (SELECT DISTINCT * FROM customer_changes)
  QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT customer_id, full_name, city, state, segment, birth_year, changed_at AS first_seen_at
FROM eff WHERE op <> 'D'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) = 1
