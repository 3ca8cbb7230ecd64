WITH t AS (
  SELECT strftime(p.date, '%Y') AS year, c.type AS move_type, count(*)::BIGINT AS times_practiced
  FROM moves_practiced p LEFT JOIN move_catalog c ON p.move_id = c.id GROUP BY ALL
)
SELECT year, move_type, times_practiced, times_practiced / sum(times_practiced) OVER (PARTITION BY year) AS share FROM t
