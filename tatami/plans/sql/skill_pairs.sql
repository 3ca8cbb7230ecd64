WITH s AS (SELECT DISTINCT member_id, date, class_id, move_id FROM moves_practiced)
SELECT a.move_id::INTEGER AS move_a, b.move_id::INTEGER AS move_b, count(*)::BIGINT AS sessions
FROM s a JOIN s b ON a.member_id = b.member_id AND a.date = b.date AND a.class_id = b.class_id AND a.move_id < b.move_id
GROUP BY a.move_id, b.move_id
