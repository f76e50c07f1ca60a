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
)
SELECT customer_id, master_id, count(*) OVER (PARTITION BY master_id) AS group_size
FROM masters
