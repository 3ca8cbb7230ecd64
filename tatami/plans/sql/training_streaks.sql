WITH w AS (SELECT DISTINCT member_id, date_trunc('week', date)::DATE AS week FROM class_attendance),
i AS (SELECT member_id, week, (week - DATE '1970-01-05') // 7 - row_number() OVER (PARTITION BY member_id ORDER BY week) AS island FROM w),
r AS (SELECT member_id, island, count(*) AS len, min(week) AS start FROM i GROUP BY ALL),
b AS (SELECT member_id, len, start, row_number() OVER (PARTITION BY member_id ORDER BY len DESC, start) AS k FROM r)
SELECT b.member_id, b.len::INTEGER AS longest_streak_weeks, b.start AS streak_start,
       (SELECT count(*) FROM w WHERE w.member_id = b.member_id)::INTEGER AS active_weeks
FROM b WHERE k = 1
