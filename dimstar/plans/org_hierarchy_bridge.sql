WITH RECURSIVE br(ancestor_id, descendant_id, depth) AS (
  SELECT unit_id, unit_id, 0 FROM org_units
  UNION ALL
  SELECT u.parent_id, br.descendant_id, br.depth + 1
  FROM br JOIN org_units u ON u.unit_id = br.ancestor_id
  WHERE u.parent_id IN (SELECT unit_id FROM org_units)
)
SELECT ancestor_id, descendant_id, CAST(depth AS INTEGER) AS depth,
       descendant_id NOT IN (SELECT parent_id FROM org_units WHERE parent_id IS NOT NULL) AS is_leaf
FROM br
