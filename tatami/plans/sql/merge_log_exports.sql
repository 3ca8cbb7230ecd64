WITH latest AS (
  SELECT member_id, date, class, max(exported_at) AS latest FROM training_log GROUP BY ALL
)
SELECT DISTINCT t.* FROM training_log t JOIN latest l
  ON t.member_id = l.member_id AND t.date IS NOT DISTINCT FROM l.date AND t.class IS NOT DISTINCT FROM l.class
 AND t.exported_at = l.latest
