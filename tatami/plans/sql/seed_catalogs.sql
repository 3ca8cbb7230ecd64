SELECT 'class' AS catalog_name, count(*)::BIGINT AS rows,
  (SELECT count(*) FROM (SELECT id FROM class_catalog WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))::BIGINT AS duplicate_ids,
  count(*) FILTER (WHERE id IS NULL OR type IS NULL OR duration IS NULL OR location IS NULL OR name IS NULL)::BIGINT AS missing_values,
  (SELECT count(*) FROM (SELECT name FROM class_catalog WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1))::BIGINT AS duplicate_names
FROM class_catalog
UNION ALL
SELECT 'move', count(*)::BIGINT,
  (SELECT count(*) FROM (SELECT id FROM move_catalog WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))::BIGINT,
  count(*) FILTER (WHERE id IS NULL OR type IS NULL OR name IS NULL)::BIGINT,
  (SELECT count(*) FROM (SELECT name FROM move_catalog WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1))::BIGINT
FROM move_catalog
UNION ALL
SELECT 'position', count(*)::BIGINT,
  (SELECT count(*) FROM (SELECT id FROM position_catalog WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))::BIGINT,
  count(*) FILTER (WHERE id IS NULL OR name IS NULL)::BIGINT,
  (SELECT count(*) FROM (SELECT name FROM position_catalog WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1))::BIGINT
FROM position_catalog
