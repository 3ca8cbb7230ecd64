SELECT 'move' AS skill_type, id, name FROM move_catalog WHERE id NOT IN (SELECT move_id FROM moves_practiced WHERE move_id IS NOT NULL)
UNION ALL
SELECT 'position', id, name FROM position_catalog WHERE id NOT IN (SELECT position_id FROM positions_practiced WHERE position_id IS NOT NULL)
