WITH att_joined AS (
  SELECT a.member_id, a.date, strftime(a.date, '%Y') AS year, strftime(a.date, '%Y-%m') AS month,
         a.class_id, c.name AS class, c.type AS class_type, c.duration AS class_duration, c.location
  FROM class_attendance a LEFT JOIN class_catalog c ON a.class_id = c.id
),
move_joined AS (
  SELECT p.id, p.member_id, p.date, strftime(p.date, '%Y') AS year, p.class_id, p.move_id, c.name AS move
  FROM moves_practiced p LEFT JOIN move_catalog c ON p.move_id = c.id
),
position_joined AS (
  SELECT p.id, p.member_id, p.date, strftime(p.date, '%Y') AS year, p.class_id, p.position_id, c.name AS position
  FROM positions_practiced p LEFT JOIN position_catalog c ON p.position_id = c.id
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
),
move_metrics AS (
  SELECT move, 'num_times_practiced' AS metric_name, 'year' AS aggregation_category, year AS aggregation_value, count(*)::BIGINT AS metric_value
  FROM move_joined GROUP BY move, year
  UNION ALL
  SELECT move, 'num_times_practiced', 'overall', 'overall', count(*)::BIGINT FROM move_joined GROUP BY move
),
position_metrics AS (
  SELECT position, 'num_times_practiced' AS metric_name, 'year' AS aggregation_category, year AS aggregation_value, count(*)::BIGINT AS metric_value
  FROM position_joined GROUP BY position, year
  UNION ALL
  SELECT position, 'num_times_practiced', 'overall', 'overall', count(*)::BIGINT FROM position_joined GROUP BY position
)
SELECT 'attendance_joined' AS model_name, unnest(['date', 'year', 'month', 'class_id', 'class', 'class_type', 'class_duration']) AS column_name,
       unnest([count(*) - count(date), count(*) - count(year), count(*) - count(month), count(*) - count(class_id), count(*) - count(class), count(*) - count(class_type), count(*) - count(class_duration)])::BIGINT AS null_rows
FROM att_joined
UNION ALL
SELECT 'moves_joined', unnest(['date', 'year', 'class_id', 'move_id', 'move']),
       unnest([count(*) - count(date), count(*) - count(year), count(*) - count(class_id), count(*) - count(move_id), count(*) - count(move)])::BIGINT
FROM move_joined
UNION ALL
SELECT 'positions_joined', unnest(['date', 'year', 'class_id', 'position_id', 'position']),
       unnest([count(*) - count(date), count(*) - count(year), count(*) - count(class_id), count(*) - count(position_id), count(*) - count(position)])::BIGINT
FROM position_joined
UNION ALL
SELECT 'class_attendance_metrics', 'aggregation_category', (count(*) - count(aggregation_category))::BIGINT FROM att_metrics
UNION ALL
SELECT 'move_metrics', unnest(['move', 'aggregation_category']), unnest([count(*) - count(move), count(*) - count(aggregation_category)])::BIGINT FROM move_metrics
UNION ALL
SELECT 'position_metrics', unnest(['position', 'aggregation_category']), unnest([count(*) - count(position), count(*) - count(aggregation_category)])::BIGINT FROM position_metrics
