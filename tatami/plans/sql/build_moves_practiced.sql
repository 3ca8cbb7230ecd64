WITH clean_log AS (
  SELECT member_id, NULLIF(date, '') AS date, NULLIF(class, '') AS class, NULLIF(notes, '') AS notes, NULLIF(position1, '') AS position1, NULLIF(position2, '') AS position2, NULLIF(position3, '') AS position3, NULLIF(move1, '') AS move1, NULLIF(move2, '') AS move2, NULLIF(move3, '') AS move3, NULLIF(move4, '') AS move4, exported_at
  FROM training_log
),
u AS (
  SELECT member_id, date, class, 1 AS slot, move1 AS move FROM clean_log WHERE move1 IS NOT NULL
  UNION ALL
  SELECT member_id, date, class, 2 AS slot, move2 AS move FROM clean_log WHERE move2 IS NOT NULL
  UNION ALL
  SELECT member_id, date, class, 3 AS slot, move3 AS move FROM clean_log WHERE move3 IS NOT NULL
  UNION ALL
  SELECT member_id, date, class, 4 AS slot, move4 AS move FROM clean_log WHERE move4 IS NOT NULL
),
r AS (
  SELECT u.slot, u.member_id, CASE WHEN regexp_full_match(u.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(u.date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(u.date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(try_strptime(u.date, '%m/%d/%Y') AS DATE) END AS date, c.id AS class_id, s.id AS move_id
  FROM u JOIN move_catalog s ON u.move = s.name JOIN class_catalog c ON u.class = c.name
  WHERE CASE WHEN regexp_full_match(u.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(u.date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(u.date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(try_strptime(u.date, '%m/%d/%Y') AS DATE) END IS NOT NULL
)
SELECT row_number() OVER (ORDER BY slot, member_id, date, class_id, move_id)::BIGINT AS id, member_id, date, class_id, move_id FROM r
