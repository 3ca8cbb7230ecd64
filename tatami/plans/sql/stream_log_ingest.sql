WITH latest AS (SELECT member_id, date, class, max(exported_at) AS latest FROM training_log GROUP BY ALL),
merged AS (
  SELECT DISTINCT t.* FROM training_log t JOIN latest l
    ON t.member_id = l.member_id AND t.date IS NOT DISTINCT FROM l.date AND t.class IS NOT DISTINCT FROM l.class AND t.exported_at = l.latest
),
clean_log AS (
  SELECT member_id, NULLIF(date, '') AS date, NULLIF(class, '') AS class, NULLIF(notes, '') AS notes, NULLIF(position1, '') AS position1, NULLIF(position2, '') AS position2, NULLIF(position3, '') AS position3, NULLIF(move1, '') AS move1, NULLIF(move2, '') AS move2, NULLIF(move3, '') AS move3, NULLIF(move4, '') AS move4, exported_at FROM merged
),
r AS (SELECT l.member_id, CASE WHEN regexp_full_match(l.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(l.date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(l.date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(try_strptime(l.date, '%m/%d/%Y') AS DATE) END AS date, c.id AS class_id, l.notes, l.exported_at FROM clean_log l JOIN class_catalog c ON l.class = c.name),
v AS (SELECT *, row_number() OVER (PARTITION BY member_id, date, class_id ORDER BY exported_at DESC, notes DESC NULLS LAST) AS k FROM r WHERE date IS NOT NULL)
SELECT member_id, date, class_id, notes FROM v WHERE k = 1
