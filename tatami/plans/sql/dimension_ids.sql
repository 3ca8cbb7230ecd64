SELECT 'class' AS catalog_name, id, name FROM class_catalog
UNION ALL SELECT 'move', id, name FROM move_catalog
UNION ALL SELECT 'position', id, name FROM position_catalog
