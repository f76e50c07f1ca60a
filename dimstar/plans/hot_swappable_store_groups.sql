WITH RECURSIVE br(ancestor_id, descendant_id, depth) AS (
  SELECT unit_id, unit_id, 0 FROM org_units
  UNION ALL
  SELECT u.parent_id, br.descendant_id, br.depth + 1
  FROM br JOIN org_units u ON u.unit_id = br.ancestor_id
  WHERE u.parent_id IN (SELECT unit_id FROM org_units)
), accepted AS (
  SELECT DISTINCT l.line_id, upper(trim(l.store_code)) AS store_code, CAST(l.amount AS DECIMAL(10,2)) AS cents
  FROM pos_lines l
  WHERE l.quantity IS NOT NULL
    AND upper(trim(l.product_code)) IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL)
    AND upper(trim(l.store_code)) IN (SELECT upper(trim(store_code)) FROM stores WHERE store_code IS NOT NULL)
), reg AS (
  SELECT br.descendant_id, arg_min_null(u.unit_name, br.depth) AS label
  FROM br JOIN org_units u ON u.unit_id = br.ancestor_id WHERE u.unit_level = 'region' GROUP BY 1
), st AS (
  SELECT upper(trim(s.store_code)) AS store_code, array_to_string(list_transform(string_split(lower(trim(s.region)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS geo, reg.label AS org
  FROM stores s LEFT JOIN reg ON reg.descendant_id = s.unit_id
)
SELECT 'geography' AS grouping, st.geo AS group_label, CAST(sum(a.cents) AS DECIMAL(18,2)) AS revenue
FROM accepted a JOIN st USING (store_code) GROUP BY 2
UNION ALL
SELECT 'organisation', st.org, CAST(sum(a.cents) AS DECIMAL(18,2)) FROM accepted a JOIN st USING (store_code) GROUP BY 2
