WITH RECURSIVE emails AS (
    SELECT DISTINCT customer_id, lower(trim(email)) AS email
    FROM customer_changes
    WHERE trim(email) <> ''
), linked AS (
    SELECT customer_id, customer_id AS other FROM customer_changes
    UNION
    SELECT linked.customer_id, theirs.customer_id
    FROM linked
    JOIN emails AS mine ON mine.customer_id = linked.other
    JOIN emails AS theirs USING (email)
), masters AS (
    SELECT customer_id, min(other) AS master_id FROM linked GROUP BY customer_id

), details AS (
    SELECT master_id, count(DISTINCT customer_id) AS group_size,
           arg_max(full_name, (changed_at, change_id)) FILTER (trim(full_name) <> '') AS full_name,
           arg_max(email, (changed_at, change_id)) FILTER (trim(email) <> '') AS email,
           arg_max(city, (changed_at, change_id)) FILTER (trim(city) <> '') AS city,
           arg_max(state, (changed_at, change_id)) FILTER (trim(state) <> '') AS state,
           arg_max(segment, (changed_at, change_id)) FILTER (trim(segment) <> '') AS segment,
           arg_max(loyalty_tier, (changed_at, change_id)) FILTER (trim(loyalty_tier) <> '') AS loyalty_tier
    FROM customer_changes JOIN masters USING (customer_id) GROUP BY master_id
), till AS (
    SELECT master_id, count(DISTINCT txn_id) AS receipts
    FROM pos_lines JOIN masters USING (customer_id)
    WHERE quantity IS NOT NULL
      AND upper(trim(product_code)) IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL)
      AND upper(trim(store_code)) IN (SELECT upper(trim(store_code)) FROM stores WHERE store_code IS NOT NULL)
    GROUP BY master_id
), web AS (
    SELECT master_id, count(DISTINCT order_id) AS web_orders FROM order_headers JOIN masters USING (customer_id) GROUP BY master_id
)
SELECT details.*, coalesce(receipts, 0) AS receipts, coalesce(web_orders, 0) AS web_orders
FROM details LEFT JOIN till USING (master_id) LEFT JOIN web USING (master_id)
