WITH position_joined AS (
  SELECT p.id, p.member_id, p.date, strftime(p.date, '%Y') AS year, p.class_id, p.position_id, c.name AS position
  FROM positions_practiced p LEFT JOIN position_catalog c ON p.position_id = c.id
)
SELECT * FROM position_joined
