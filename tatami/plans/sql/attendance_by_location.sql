WITH att_joined AS (
  SELECT a.member_id, a.date, strftime(a.date, '%Y') AS year, strftime(a.date, '%Y-%m') AS month,
         a.class_id, c.name AS class, c.type AS class_type, c.duration AS class_duration, c.location
  FROM class_attendance a LEFT JOIN class_catalog c ON a.class_id = c.id
)
SELECT location, month, count(*)::BIGINT AS classes, count(DISTINCT member_id)::BIGINT AS members, sum(class_duration)::BIGINT AS minutes FROM att_joined GROUP BY location, month
