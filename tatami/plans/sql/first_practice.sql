SELECT member_id, move_id, min(date) AS first_date, max(date) AS last_date, count(*)::BIGINT AS times,
       count(DISTINCT (date, class_id))::BIGINT AS sessions
FROM moves_practiced GROUP BY member_id, move_id
