WITH t AS (
  SELECT strftime(a.date, '%Y') AS year, a.class_id, count(*)::BIGINT AS attendances, count(DISTINCT a.member_id)::BIGINT AS members
  FROM class_attendance a GROUP BY ALL
)
SELECT t.year, t.class_id, c.name AS class, t.attendances, t.members,
       rank() OVER (PARTITION BY t.year ORDER BY t.attendances DESC)::BIGINT AS rank
FROM t LEFT JOIN class_catalog c ON t.class_id = c.id
