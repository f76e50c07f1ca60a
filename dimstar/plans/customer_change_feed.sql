WITH b AS (SELECT * FROM (SELECT customer_id, full_name, email, city, state, segment, loyalty_tier, birth_year, annual_income, op
   FROM (SELECT * FROM (SELECT DISTINCT * FROM customer_changes) WHERE changed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
         QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1)
   QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1) WHERE op <> 'D'),
a AS (SELECT * FROM (SELECT customer_id, full_name, email, city, state, segment, loyalty_tier, birth_year, annual_income, op
   FROM (SELECT * FROM (SELECT DISTINCT * FROM customer_changes) WHERE changed_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
         QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1)
   QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1) WHERE op <> 'D'),
j AS (
  SELECT coalesce(a.customer_id, b.customer_id) AS customer_id, a.customer_id IS NULL AS gone, b.customer_id IS NULL AS new,
         list_filter([
           CASE WHEN a.annual_income IS DISTINCT FROM b.annual_income THEN 'annual_income' END,
           CASE WHEN a.birth_year IS DISTINCT FROM b.birth_year THEN 'birth_year' END,
           CASE WHEN a.city IS DISTINCT FROM b.city THEN 'city' END,
           CASE WHEN a.email IS DISTINCT FROM b.email THEN 'email' END,
           CASE WHEN a.full_name IS DISTINCT FROM b.full_name THEN 'full_name' END,
           CASE WHEN a.loyalty_tier IS DISTINCT FROM b.loyalty_tier THEN 'loyalty_tier' END,
           CASE WHEN a.segment IS DISTINCT FROM b.segment THEN 'segment' END,
           CASE WHEN a.state IS DISTINCT FROM b.state THEN 'state' END], lambda x: x IS NOT NULL) AS diffs
  FROM b FULL OUTER JOIN a ON a.customer_id = b.customer_id
)
SELECT customer_id, CASE WHEN new THEN 'insert' WHEN gone THEN 'delete' ELSE 'update' END AS change_type,
       CASE WHEN new OR gone THEN CAST([] AS VARCHAR[]) ELSE diffs END AS changed_columns
FROM j WHERE new OR gone OR len(diffs) > 0
