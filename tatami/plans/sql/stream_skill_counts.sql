WITH latest AS (SELECT member_id, date, class, max(exported_at) AS latest FROM training_log GROUP BY ALL),
merged AS (
  SELECT DISTINCT t.* FROM training_log t JOIN latest l
    ON t.member_id = l.member_id AND t.date IS NOT DISTINCT FROM l.date AND t.class IS NOT DISTINCT FROM l.class AND t.exported_at = l.latest
),
clean_log AS (
  SELECT member_id, NULLIF(date, '') AS date, NULLIF(class, '') AS class, NULLIF(notes, '') AS notes, NULLIF(position1, '') AS position1, NULLIF(position2, '') AS position2, NULLIF(position3, '') AS position3, NULLIF(move1, '') AS move1, NULLIF(move2, '') AS move2, NULLIF(move3, '') AS move3, NULLIF(move4, '') AS move4, exported_at FROM merged
),
d AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS pdate FROM clean_log),
u AS (
  SELECT member_id, date, class, pdate, 1 AS slot, move1 AS move FROM (SELECT * FROM d WHERE pdate IS NOT NULL) WHERE move1 IS NOT NULL
  UNION ALL
  SELECT member_id, date, class, pdate, 2 AS slot, move2 AS move FROM (SELECT * FROM d WHERE pdate IS NOT NULL) WHERE move2 IS NOT NULL
  UNION ALL
  SELECT member_id, date, class, pdate, 3 AS slot, move3 AS move FROM (SELECT * FROM d WHERE pdate IS NOT NULL) WHERE move3 IS NOT NULL
  UNION ALL
  SELECT member_id, date, class, pdate, 4 AS slot, move4 AS move FROM (SELECT * FROM d WHERE pdate IS NOT NULL) WHERE move4 IS NOT NULL
)
SELECT c.name AS move, strftime(u.pdate, '%Y') AS year, count(*)::BIGINT AS times
FROM u JOIN move_catalog c ON u.move = c.name GROUP BY ALL
