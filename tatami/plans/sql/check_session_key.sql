SELECT 'moves_practiced' AS table_name, member_id, date, class_id, count(*)::BIGINT AS rows
FROM moves_practiced p WHERE NOT EXISTS (SELECT 1 FROM class_attendance a WHERE a.member_id = p.member_id AND a.date = p.date AND a.class_id = p.class_id)
GROUP BY member_id, date, class_id
UNION ALL
SELECT 'positions_practiced', member_id, date, class_id, count(*)::BIGINT
FROM positions_practiced p WHERE NOT EXISTS (SELECT 1 FROM class_attendance a WHERE a.member_id = p.member_id AND a.date = p.date AND a.class_id = p.class_id)
GROUP BY member_id, date, class_id
