WITH d AS (SELECT DISTINCT member_id, date FROM class_attendance),
g AS (SELECT member_id, date AS break_from, lead(date) OVER (PARTITION BY member_id ORDER BY date) AS nxt FROM d),
b AS (SELECT member_id, break_from, (nxt - break_from)::INTEGER AS break_days,
             row_number() OVER (PARTITION BY member_id ORDER BY nxt - break_from DESC, break_from) AS k FROM g WHERE nxt IS NOT NULL)
SELECT member_id, break_days, break_from, (break_from + break_days)::DATE AS break_to FROM b WHERE k = 1
