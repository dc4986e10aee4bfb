SELECT kind, to_timestamp(epoch_us(fetched_at) // 3600000000 * 3600) AS hour_start,
       count(*) AS n_fetches,
       count(*) FILTER (outcome = 'readable') AS n_readable,
       count(*) FILTER (outcome = 'blocked') AS n_blocked,
       count(*) FILTER (outcome = 'no_answer') AS n_no_answer,
       count(*) FILTER (outcome = 'other') AS n_other,
       count(*) FILTER (attempts > 1) AS n_retried
FROM {{fetch_outcomes}}
GROUP BY kind, hour_start
