WITH c AS (SELECT member_id, year(date) AS year, count(*) AS n FROM class_attendance GROUP BY ALL),
s AS (SELECT member_id, min(year) AS f, max(year) AS l FROM c GROUP BY ALL),
g AS (SELECT member_id, unnest(range(f, l + 1)) AS year FROM s),
filled AS (SELECT g.member_id, g.year, coalesce(c.n, 0)::BIGINT AS classes FROM g LEFT JOIN c USING (member_id, year))
SELECT member_id, year::INTEGER AS year, classes, lag(classes) OVER (PARTITION BY member_id ORDER BY year) AS prev_classes,
       classes - lag(classes) OVER (PARTITION BY member_id ORDER BY year) AS change
FROM filled
