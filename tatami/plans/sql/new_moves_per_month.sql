WITH f AS (SELECT member_id, move_id, strftime(min(date), '%Y-%m') AS month FROM moves_practiced GROUP BY ALL),
n AS (SELECT member_id, month, count(*)::BIGINT AS new_moves FROM f GROUP BY ALL)
SELECT member_id, month, new_moves, sum(new_moves) OVER (PARTITION BY member_id ORDER BY month)::BIGINT AS total_moves FROM n
