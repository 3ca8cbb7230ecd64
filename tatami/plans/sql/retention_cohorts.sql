WITH m AS (SELECT DISTINCT member_id, strftime(date, '%Y-%m') AS month FROM class_attendance),
c AS (SELECT member_id, min(month) AS cohort FROM m GROUP BY ALL),
sz AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY ALL),
a AS (
  SELECT c.cohort, ((substr(m.month, 1, 4)::INTEGER - substr(c.cohort, 1, 4)::INTEGER) * 12
                    + substr(m.month, 6, 2)::INTEGER - substr(c.cohort, 6, 2)::INTEGER) AS months_since,
         count(DISTINCT m.member_id) AS active_members
  FROM m JOIN c USING (member_id) GROUP BY ALL
)
SELECT a.cohort, a.months_since::INTEGER AS months_since, sz.cohort_size::BIGINT AS cohort_size, a.active_members::BIGINT AS active_members,
       a.active_members / sz.cohort_size AS retention
FROM a JOIN sz USING (cohort)
