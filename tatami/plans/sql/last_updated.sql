SELECT max(updated_at) AS last_updated,
       strftime(timezone('UTC', max(updated_at)), '%Y-%m-%d %H:%M:%S') || ' UTC' AS label
FROM class_attendance
