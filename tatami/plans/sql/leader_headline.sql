WITH move_joined AS (
  SELECT p.id, p.member_id, p.date, strftime(p.date, '%Y') AS year, p.class_id, p.move_id, c.name AS move
  FROM moves_practiced p LEFT JOIN move_catalog c ON p.move_id = c.id
),
position_joined AS (
  SELECT p.id, p.member_id, p.date, strftime(p.date, '%Y') AS year, p.class_id, p.position_id, c.name AS position
  FROM positions_practiced p LEFT JOIN position_catalog c ON p.position_id = c.id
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
),
skill_counts AS (
  SELECT 'move' AS skill_type, aggregation_value AS view, move AS skill, metric_value AS num_times_practiced FROM move_metrics WHERE move IS NOT NULL
  UNION ALL
  SELECT 'position', aggregation_value, position, metric_value FROM position_metrics WHERE position IS NOT NULL
),
ranked AS (
  SELECT *, (1 + (SELECT count(*) FROM skill_counts o WHERE o.skill_type = s.skill_type AND o.view = s.view AND o.num_times_practiced > s.num_times_practiced))::BIGINT AS rank
  FROM skill_counts s
),
leaders AS (SELECT skill_type, view, list_sort(list(skill)) AS names FROM ranked WHERE rank = 1 GROUP BY skill_type, view)
SELECT skill_type, view,
       array_to_string(names, ', ')
       || CASE WHEN len(names) > 1 THEN ' were the most practiced ' || skill_type || 's' ELSE ' was the most practiced ' || skill_type END
       || CASE WHEN view = 'overall' THEN ' overall' ELSE ' in ' || view END AS headline
FROM leaders
