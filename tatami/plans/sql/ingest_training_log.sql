WITH clean_log AS (
  SELECT member_id, NULLIF(date, '') AS date, NULLIF(class, '') AS class, NULLIF(notes, '') AS notes, NULLIF(position1, '') AS position1, NULLIF(position2, '') AS position2, NULLIF(position3, '') AS position3, NULLIF(move1, '') AS move1, NULLIF(move2, '') AS move2, NULLIF(move3, '') AS move3, NULLIF(move4, '') AS move4, exported_at
  FROM training_log
),
r AS (SELECT l.member_id, CASE WHEN regexp_full_match(l.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(l.date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(l.date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(try_strptime(l.date, '%m/%d/%Y') AS DATE) END AS d, c.id AS class_id FROM clean_log l LEFT JOIN class_catalog c ON l.class = c.name),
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
SELECT 'bad_date' AS check_name, (SELECT count(*) FROM clean_log WHERE CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END IS NULL)::BIGINT AS violations
UNION ALL SELECT 'unresolved_class', (SELECT count(*) FROM clean_log WHERE class IS NULL OR class NOT IN (SELECT name FROM class_catalog))::BIGINT
UNION ALL SELECT 'unresolved_move', (SELECT count(*) FROM m WHERE name NOT IN (SELECT name FROM move_catalog))::BIGINT
UNION ALL SELECT 'unresolved_position', (SELECT count(*) FROM p WHERE name NOT IN (SELECT name FROM position_catalog))::BIGINT
UNION ALL SELECT 'repeated_session', (SELECT count(*) FROM (SELECT 1 FROM r WHERE d IS NOT NULL AND class_id IS NOT NULL GROUP BY member_id, d, class_id HAVING count(*) > 1))::BIGINT
