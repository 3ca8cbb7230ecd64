WITH clean_log AS (
  SELECT member_id, NULLIF(date, '') AS date, NULLIF(class, '') AS class, NULLIF(notes, '') AS notes, NULLIF(position1, '') AS position1, NULLIF(position2, '') AS position2, NULLIF(position3, '') AS position3, NULLIF(move1, '') AS move1, NULLIF(move2, '') AS move2, NULLIF(move3, '') AS move3, NULLIF(move4, '') AS move4, exported_at
  FROM training_log
),
d AS (SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS d, exported_at FROM clean_log),
l AS (SELECT strftime(d, '%Y-%m') AS month, (CAST(timezone('UTC', exported_at) AS DATE) - d)::INTEGER AS lag_days FROM d WHERE d IS NOT NULL)
SELECT month, count(*)::BIGINT AS rows, count(*) FILTER (WHERE lag_days <= 7)::BIGINT AS within_7,
       count(*) FILTER (WHERE lag_days <= 28)::BIGINT AS within_28, max(lag_days)::INTEGER AS max_lag_days
FROM l GROUP BY month
