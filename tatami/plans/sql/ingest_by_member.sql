WITH clean_log AS (
  SELECT member_id, NULLIF(date, '') AS date, NULLIF(class, '') AS class, NULLIF(notes, '') AS notes, NULLIF(position1, '') AS position1, NULLIF(position2, '') AS position2, NULLIF(position3, '') AS position3, NULLIF(move1, '') AS move1, NULLIF(move2, '') AS move2, NULLIF(move3, '') AS move3, NULLIF(move4, '') AS move4, exported_at
  FROM training_log
),
r AS (
  SELECT l.*, CASE WHEN regexp_full_match(l.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(l.date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(l.date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(try_strptime(l.date, '%m/%d/%Y') AS DATE) END AS d, l.class IN (SELECT name FROM class_catalog) AS class_ok,
         ((move1 IS NOT NULL AND move1 NOT IN (SELECT name FROM move_catalog)) OR (move2 IS NOT NULL AND move2 NOT IN (SELECT name FROM move_catalog)) OR (move3 IS NOT NULL AND move3 NOT IN (SELECT name FROM move_catalog)) OR (move4 IS NOT NULL AND move4 NOT IN (SELECT name FROM move_catalog))
          OR (position1 IS NOT NULL AND position1 NOT IN (SELECT name FROM position_catalog)) OR (position2 IS NOT NULL AND position2 NOT IN (SELECT name FROM position_catalog)) OR (position3 IS NOT NULL AND position3 NOT IN (SELECT name FROM position_catalog))) AS slot_bad
  FROM clean_log l
),
k AS (SELECT member_id, d, class, count(*) AS n FROM r WHERE d IS NOT NULL AND class_ok GROUP BY ALL),
f AS (
  SELECT r.member_id,
         (r.d IS NULL OR r.class_ok IS NOT TRUE OR r.slot_bad OR coalesce(k.n, 0) > 1) AS involved
  FROM r LEFT JOIN k ON r.member_id = k.member_id AND r.d = k.d AND r.class = k.class
)
SELECT member_id, count(*) FILTER (WHERE involved) = 0 AS loaded, count(*) FILTER (WHERE involved)::BIGINT AS problems
FROM f GROUP BY member_id
