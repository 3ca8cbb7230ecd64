WITH span AS (SELECT member_id, date_trunc('month', min(date))::DATE AS f, date_trunc('month', max(date))::DATE AS l FROM class_attendance GROUP BY ALL),
grid AS (SELECT member_id, strftime(unnest(generate_series(f, l, INTERVAL 1 MONTH)), '%Y-%m') AS month FROM span),
cnt AS (SELECT member_id, strftime(date, '%Y-%m') AS month, count(*) AS n FROM class_attendance GROUP BY ALL),
filled AS (SELECT g.member_id, g.month, coalesce(c.n, 0)::BIGINT AS classes FROM grid g LEFT JOIN cnt c USING (member_id, month))
SELECT * FROM filled
