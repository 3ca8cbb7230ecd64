SELECT 'class_attendance' AS table_name, 'class_id' AS column_name, class_id::INTEGER AS missing_id, count(*)::BIGINT AS rows
FROM class_attendance WHERE class_id IS NOT NULL AND class_id NOT IN (SELECT id FROM class_catalog) GROUP BY class_id
UNION ALL
SELECT 'moves_practiced' AS table_name, 'class_id' AS column_name, class_id::INTEGER AS missing_id, count(*)::BIGINT AS rows
FROM moves_practiced WHERE class_id IS NOT NULL AND class_id NOT IN (SELECT id FROM class_catalog) GROUP BY class_id
UNION ALL
SELECT 'positions_practiced' AS table_name, 'class_id' AS column_name, class_id::INTEGER AS missing_id, count(*)::BIGINT AS rows
FROM positions_practiced WHERE class_id IS NOT NULL AND class_id NOT IN (SELECT id FROM class_catalog) GROUP BY class_id
UNION ALL
SELECT 'moves_practiced' AS table_name, 'move_id' AS column_name, move_id::INTEGER AS missing_id, count(*)::BIGINT AS rows
FROM moves_practiced WHERE move_id IS NOT NULL AND move_id NOT IN (SELECT id FROM move_catalog) GROUP BY move_id
UNION ALL
SELECT 'positions_practiced' AS table_name, 'position_id' AS column_name, position_id::INTEGER AS missing_id, count(*)::BIGINT AS rows
FROM positions_practiced WHERE position_id IS NOT NULL AND position_id NOT IN (SELECT id FROM position_catalog) GROUP BY position_id
