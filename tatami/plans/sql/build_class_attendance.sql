WITH clean_log AS (
  SELECT member_id, NULLIF(date, '') AS date, NULLIF(class, '') AS class, NULLIF(notes, '') AS notes, NULLIF(position1, '') AS position1, NULLIF(position2, '') AS position2, NULLIF(position3, '') AS position3, NULLIF(move1, '') AS move1, NULLIF(move2, '') AS move2, NULLIF(move3, '') AS move3, NULLIF(move4, '') AS move4, exported_at
  FROM training_log
)
SELECT l.member_id, CASE WHEN regexp_full_match(l.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(l.date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(l.date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(try_strptime(l.date, '%m/%d/%Y') AS DATE) END AS date, c.id AS class_id, l.notes
FROM clean_log l JOIN class_catalog c ON l.class = c.name
WHERE CASE WHEN regexp_full_match(l.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(l.date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(l.date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(try_strptime(l.date, '%m/%d/%Y') AS DATE) END IS NOT NULL
