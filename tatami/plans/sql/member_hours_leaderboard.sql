WITH att_joined AS (
  SELECT a.member_id, a.date, strftime(a.date, '%Y') AS year, strftime(a.date, '%Y-%m') AS month,
         a.class_id, c.name AS class, c.type AS class_type, c.duration AS class_duration, c.location
  FROM class_attendance a LEFT JOIN class_catalog c ON a.class_id = c.id
),
h AS (SELECT year, member_id, count(*)::BIGINT AS classes, coalesce(sum(class_duration), 0) / 60.0 AS hours FROM att_joined GROUP BY ALL)
SELECT year, member_id, classes, hours, rank() OVER (PARTITION BY year ORDER BY hours DESC)::BIGINT AS rank FROM h
