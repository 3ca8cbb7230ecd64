WITH move_joined AS (
  SELECT p.id, p.member_id, p.date, strftime(p.date, '%Y') AS year, p.class_id, p.move_id, c.name AS move
  FROM moves_practiced p LEFT JOIN move_catalog c ON p.move_id = c.id
),
move_metrics AS (
  SELECT member_id, move, 'num_times_practiced' AS metric_name, 'year' AS aggregation_category, year AS aggregation_value, count(*)::BIGINT AS metric_value
  FROM move_joined GROUP BY member_id, move, year
  UNION ALL
  SELECT member_id, move, 'num_times_practiced', 'overall', 'overall', count(*)::BIGINT FROM move_joined GROUP BY member_id, move
)
SELECT * FROM move_metrics
