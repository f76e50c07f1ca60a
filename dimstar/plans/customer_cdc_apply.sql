WITH eff AS (
  SELECT * FROM (SELECT DISTINCT * FROM customer_changes)
  QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT customer_id, full_name, email, city, state, segment, loyalty_tier, birth_year, annual_income,
       changed_at AS last_changed_at
FROM eff QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1 AND op <> 'D'
