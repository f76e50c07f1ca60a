WITH RECURSIVE br(ancestor_id, descendant_id, depth) AS (
  SELECT unit_id, unit_id, 0 FROM org_units
  UNION ALL
  SELECT u.parent_id, br.descendant_id, br.depth + 1
  FROM br JOIN org_units u ON u.unit_id = br.ancestor_id
  WHERE u.parent_id IN (SELECT unit_id FROM org_units)
), p AS (
  SELECT descendant_id AS unit_id, '/' || string_agg(CAST(ancestor_id AS VARCHAR), '/' ORDER BY depth DESC) || '/' AS path,
         CAST(max(depth) AS INTEGER) AS depth
  FROM br GROUP BY descendant_id
), c AS (
  SELECT br.ancestor_id AS unit_id, count(*) AS n FROM br JOIN stores s ON s.unit_id = br.descendant_id GROUP BY 1
)
SELECT p.unit_id, p.path, p.depth, CAST(coalesce(c.n, 0) AS BIGINT) AS store_count FROM p LEFT JOIN c USING (unit_id)
