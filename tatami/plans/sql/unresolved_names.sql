WITH clean_log AS (
  SELECT member_id, NULLIF(date, '') AS date, NULLIF(class, '') AS class, NULLIF(notes, '') AS notes, NULLIF(position1, '') AS position1, NULLIF(position2, '') AS position2, NULLIF(position3, '') AS position3, NULLIF(move1, '') AS move1, NULLIF(move2, '') AS move2, NULLIF(move3, '') AS move3, NULLIF(move4, '') AS move4, exported_at
  FROM training_log
),
m AS (
  SELECT member_id, date, class, 1 AS slot, move1 AS name FROM clean_log WHERE move1 IS NOT NULL
  UNION ALL
  SELECT member_id, date, class, 2 AS slot, move2 AS name FROM clean_log WHERE move2 IS NOT NULL
  UNION ALL
  SELECT member_id, date, class, 3 AS slot, move3 AS name FROM clean_log WHERE move3 IS NOT NULL
  UNION ALL
  SELECT member_id, date, class, 4 AS slot, move4 AS name FROM clean_log WHERE move4 IS NOT NULL
),
p AS (
  SELECT member_id, date, class, 1 AS slot, position1 AS name FROM clean_log WHERE position1 IS NOT NULL
  UNION ALL
  SELECT member_id, date, class, 2 AS slot, position2 AS name FROM clean_log WHERE position2 IS NOT NULL
  UNION ALL
  SELECT member_id, date, class, 3 AS slot, position3 AS name FROM clean_log WHERE position3 IS NOT NULL
)
SELECT 'class' AS kind, class AS name, count(*)::BIGINT AS rows FROM clean_log
  WHERE class IS NULL OR class NOT IN (SELECT name FROM class_catalog) GROUP BY class
UNION ALL
SELECT 'move', name, count(*)::BIGINT FROM m WHERE name NOT IN (SELECT name FROM move_catalog) GROUP BY name
UNION ALL
SELECT 'position', name, count(*)::BIGINT FROM p WHERE name NOT IN (SELECT name FROM position_catalog) GROUP BY name
