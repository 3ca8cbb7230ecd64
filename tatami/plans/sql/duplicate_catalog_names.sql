SELECT 'class' AS catalog_name, name, list_sort(list(id)) AS ids FROM class_catalog GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'move' AS catalog_name, name, list_sort(list(id)) AS ids FROM move_catalog GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'position' AS catalog_name, name, list_sort(list(id)) AS ids FROM position_catalog GROUP BY name HAVING count(*) > 1
