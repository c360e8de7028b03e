-- Forecast series present in exactly one of the two feeds.
WITH e AS (SELECT reach_id, issue_date, max(landed_at) AS landed FROM forecast_ensembles GROUP BY ALL),
s AS (SELECT reach_id, issue_date, max(landed_at) AS landed FROM forecast_stats GROUP BY ALL)
SELECT coalesce(e.reach_id, s.reach_id) AS reach_id, coalesce(e.issue_date, s.issue_date) AS issue_date,
       e.reach_id IS NOT NULL AS has_ensembles, s.reach_id IS NOT NULL AS has_stats,
       coalesce(e.landed, s.landed) AS latest_landed_at
FROM e FULL JOIN s ON e.reach_id = s.reach_id AND e.issue_date = s.issue_date
WHERE (e.reach_id IS NULL) <> (s.reach_id IS NULL)
