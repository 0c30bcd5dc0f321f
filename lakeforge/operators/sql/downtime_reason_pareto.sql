, p AS (SELECT reason, COUNT(*) AS events, SUM(duration_mins) AS minutes FROM s_downtime GROUP BY 1),
t AS (SELECT SUM(minutes) AS total FROM p)
SELECT row_number() OVER (ORDER BY minutes DESC, reason ASC NULLS LAST) AS rank, reason, events,
       CAST(minutes AS BIGINT) AS minutes, minutes / t.total AS share,
       SUM(minutes) OVER (ORDER BY minutes DESC, reason ASC NULLS LAST ROWS UNBOUNDED PRECEDING) / t.total AS cumulative_share
FROM p, t
