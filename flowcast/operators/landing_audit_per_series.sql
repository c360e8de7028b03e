-- Landings, lateness, latest and repeated rows per forecast series.
WITH per_landing AS (
    SELECT reach_id, issue_date, landed_at, count(*) AS n_rows, count(DISTINCT valid_time) AS n_distinct
    FROM forecast_ensembles GROUP BY ALL
)
SELECT reach_id, issue_date, CAST(count(*) AS INTEGER) AS n_landings,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       (epoch_us(min(landed_at)) - epoch_us(CAST(issue_date AS TIMESTAMP))) / 3600000000.0 AS lateness_hours,
       CAST(arg_max(n_distinct, landed_at) AS BIGINT) AS n_rows_latest,
       CAST(sum(n_rows) - sum(n_distinct) AS BIGINT) AS n_repeated_rows
FROM per_landing GROUP BY reach_id, issue_date
