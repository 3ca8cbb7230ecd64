WITH move_joined AS (
  SELECT p.id, p.member_id, p.date, strftime(p.date, '%Y') AS year, p.class_id, p.move_id, c.name AS move
  FROM moves_practiced p LEFT JOIN move_catalog c ON p.move_id = c.id
),
position_joined AS (
  SELECT p.id, p.member_id, p.date, strftime(p.date, '%Y') AS year, p.class_id, p.position_id, c.name AS position
  FROM positions_practiced p LEFT JOIN position_catalog c ON p.position_id = c.id
),
move_metrics AS (
  SELECT member_id, move, 'num_times_practiced' AS metric_name, 'year' AS aggregation_category, year AS aggregation_value, count(*)::BIGINT AS metric_value
  FROM move_joined GROUP BY member_id, move, year
  UNION ALL
  SELECT member_id, move, 'num_times_practiced', 'overall', 'overall', count(*)::BIGINT FROM move_joined GROUP BY member_id, move
),
position_metrics AS (
  SELECT member_id, position, 'num_times_practiced' AS metric_name, 'year' AS aggregation_category, year AS aggregation_value, count(*)::BIGINT AS metric_value
  FROM position_joined GROUP BY member_id, position, year
  UNION ALL
  SELECT member_id, position, 'num_times_practiced', 'overall', 'overall', count(*)::BIGINT FROM position_joined GROUP BY member_id, position
),
o AS (
  SELECT member_id, 'move' AS skill_type, move AS skill, metric_value AS num_times_practiced FROM move_metrics WHERE aggregation_category = 'overall' AND move IS NOT NULL
  UNION ALL
  SELECT member_id, 'position', position, metric_value FROM position_metrics WHERE aggregation_category = 'overall' AND position IS NOT NULL
)
SELECT * FROM o WHERE num_times_practiced = (SELECT max(num_times_practiced) FROM o i WHERE i.member_id = o.member_id AND i.skill_type = o.skill_type)
