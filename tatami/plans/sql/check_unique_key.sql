SELECT member_id, date, class_id, count(*)::BIGINT AS rows,
       count(DISTINCT ROW(member_id, date, class_id, notes, created_at, updated_at))::BIGINT AS distinct_rows
FROM class_attendance GROUP BY member_id, date, class_id HAVING count(*) > 1
