SELECT 'unique_key' AS check_name, 'class_attendance' AS table_name,
  (SELECT count(*) FROM (SELECT 1 FROM class_attendance WHERE member_id IS NOT NULL AND date IS NOT NULL AND class_id IS NOT NULL GROUP BY member_id, date, class_id HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 'unique_key', 'moves_practiced', (SELECT count(*) FROM (SELECT 1 FROM moves_practiced WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'unique_key', 'positions_practiced', (SELECT count(*) FROM (SELECT 1 FROM positions_practiced WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'foreign_key', 'class_attendance', (SELECT count(*) FROM class_attendance WHERE class_id IS NOT NULL AND class_id NOT IN (SELECT id FROM class_catalog))::BIGINT
UNION ALL SELECT 'foreign_key', 'moves_practiced', (SELECT count(*) FROM moves_practiced WHERE move_id IS NOT NULL AND move_id NOT IN (SELECT id FROM move_catalog))::BIGINT
UNION ALL SELECT 'foreign_key', 'positions_practiced', (SELECT count(*) FROM positions_practiced WHERE position_id IS NOT NULL AND position_id NOT IN (SELECT id FROM position_catalog))::BIGINT
UNION ALL SELECT 'session_key', 'moves_practiced', (SELECT count(*) FROM moves_practiced p WHERE NOT EXISTS (SELECT 1 FROM class_attendance a WHERE a.member_id = p.member_id AND a.date = p.date AND a.class_id = p.class_id))::BIGINT
UNION ALL SELECT 'session_key', 'positions_practiced', (SELECT count(*) FROM positions_practiced p WHERE NOT EXISTS (SELECT 1 FROM class_attendance a WHERE a.member_id = p.member_id AND a.date = p.date AND a.class_id = p.class_id))::BIGINT
UNION ALL SELECT 'not_null', 'class_attendance', (SELECT count(*) FROM class_attendance WHERE member_id IS NULL OR date IS NULL OR class_id IS NULL)::BIGINT
UNION ALL SELECT 'not_null', 'moves_practiced', (SELECT count(*) FROM moves_practiced WHERE id IS NULL OR member_id IS NULL OR date IS NULL OR class_id IS NULL OR move_id IS NULL)::BIGINT
UNION ALL SELECT 'not_null', 'positions_practiced', (SELECT count(*) FROM positions_practiced WHERE id IS NULL OR member_id IS NULL OR date IS NULL OR class_id IS NULL OR position_id IS NULL)::BIGINT
