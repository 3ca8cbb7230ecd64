WITH clean_log AS (
  SELECT member_id, NULLIF(date, '') AS date, NULLIF(class, '') AS class, NULLIF(notes, '') AS notes, NULLIF(position1, '') AS position1, NULLIF(position2, '') AS position2, NULLIF(position3, '') AS position3, NULLIF(move1, '') AS move1, NULLIF(move2, '') AS move2, NULLIF(move3, '') AS move3, NULLIF(move4, '') AS move4, exported_at
  FROM training_log
),
u AS (
  SELECT member_id, date, class, 1 AS slot, position1 AS position FROM clean_log WHERE position1 IS NOT NULL
  UNION ALL
  SELECT member_id, date, class, 2 AS slot, position2 AS position FROM clean_log WHERE position2 IS NOT NULL
  UNION ALL
  SELECT member_id, date, class, 3 AS slot, position3 AS position FROM clean_log WHERE position3 IS NOT NULL
)
SELECT u.*, c.id AS position_id FROM u LEFT JOIN position_catalog c ON u.position = c.name
