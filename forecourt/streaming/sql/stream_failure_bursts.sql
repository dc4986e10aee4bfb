WITH failures AS (
    SELECT *,
           epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY run_id ORDER BY fetched_at)
               AS pause
    FROM {{fetch_outcomes}}
    WHERE outcome != 'readable'
), numbered AS (
    SELECT *, sum(if(pause > 60000000, 1, 0)) OVER (PARTITION BY run_id ORDER BY fetched_at) AS burst
    FROM failures
)
SELECT run_id, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS n_failures,
       count(*) FILTER (outcome = 'blocked') AS n_blocked
FROM numbered
GROUP BY run_id, burst
