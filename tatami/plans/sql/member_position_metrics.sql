WITH position_joined AS (
  SELECT p.id, p.member_id, p.date, strftime(p.date, '%Y') AS year, p.class_id, p.position_id, c.name AS position
  FROM positions_practiced p LEFT JOIN position_catalog c ON p.position_id = c.id
),
position_metrics AS (
  SELECT member_id, position, 'num_times_practiced' AS metric_name, 'year' AS aggregation_category, year AS aggregation_value, count(*)::BIGINT AS metric_value
  FROM position_joined GROUP BY member_id, position, year
  UNION ALL
  SELECT member_id, position, 'num_times_practiced', 'overall', 'overall', count(*)::BIGINT FROM position_joined GROUP BY member_id, position
)
SELECT * FROM position_metrics
