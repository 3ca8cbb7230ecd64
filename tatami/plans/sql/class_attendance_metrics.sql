WITH att_joined AS (
  SELECT a.member_id, a.date, strftime(a.date, '%Y') AS year, strftime(a.date, '%Y-%m') AS month,
         a.class_id, c.name AS class, c.type AS class_type, c.duration AS class_duration, c.location
  FROM class_attendance a LEFT JOIN class_catalog c ON a.class_id = c.id
),
att_metrics AS (
  SELECT 'num_classes_attended' AS metric_name, 'month' AS aggregation_category, month AS aggregation_value, count(*)::BIGINT AS metric_value FROM att_joined GROUP BY month
  UNION ALL SELECT 'num_class_minutes', 'month', month, sum(class_duration)::BIGINT FROM att_joined GROUP BY month
  UNION ALL SELECT 'num_classes_attended', 'year', year, count(*)::BIGINT FROM att_joined GROUP BY year
  UNION ALL SELECT 'num_class_minutes', 'year', year, sum(class_duration)::BIGINT FROM att_joined GROUP BY year
  UNION ALL SELECT 'num_months_trained', 'year', year, count(DISTINCT month)::BIGINT FROM att_joined GROUP BY year
  UNION ALL SELECT 'num_classes_attended', 'overall', 'overall', count(*)::BIGINT FROM att_joined HAVING count(*) > 0
  UNION ALL SELECT 'num_class_minutes', 'overall', 'overall', sum(class_duration)::BIGINT FROM att_joined HAVING count(*) > 0
  UNION ALL SELECT 'num_months_trained', 'overall', 'overall', count(DISTINCT month)::BIGINT FROM att_joined HAVING count(*) > 0
)
SELECT * FROM att_metrics
