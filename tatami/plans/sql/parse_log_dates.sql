SELECT member_id, exported_at, date AS date_text, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS date FROM training_log
