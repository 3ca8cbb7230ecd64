WITH move_joined AS (
  SELECT p.id, p.member_id, p.date, strftime(p.date, '%Y') AS year, p.class_id, p.move_id, c.name AS move
  FROM moves_practiced p LEFT JOIN move_catalog c ON p.move_id = c.id
)
SELECT * FROM move_joined
