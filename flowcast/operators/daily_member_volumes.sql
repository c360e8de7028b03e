-- Daily volume (m3/d) of each ensemble member 1-51 per reach, issue date and UTC day,
-- over the complete timesteps of each series' latest landing.
WITH latest AS (
    SELECT e.*
    FROM forecast_ensembles e
    WHERE e.landed_at = (
        SELECT max(x.landed_at) FROM forecast_ensembles x
        WHERE x.reach_id = e.reach_id AND x.issue_date = e.issue_date
    )
),
steps AS (
    SELECT DISTINCT ON (reach_id, issue_date, valid_time) * FROM latest
),
cells AS (
    UNPIVOT steps ON COLUMNS('^ensemble_[0-9][0-9]_m3s$') INTO NAME col VALUE flow
),
members AS (
    SELECT reach_id, issue_date, valid_time, CAST(substr(col, 10, 2) AS INTEGER) AS member, flow
    FROM cells
),
complete AS (
    SELECT reach_id, issue_date, valid_time
    FROM members
    WHERE member <= 51 AND NOT isnan(flow)
    GROUP BY reach_id, issue_date, valid_time
    HAVING count(DISTINCT member) = 51
)
SELECT m.reach_id, m.issue_date,
       DATE '1970-01-01' + CAST(floor(epoch_us(m.valid_time) / 86400000000) AS INTEGER) AS date,
       m.member,
       avg(CASE WHEN m.flow * 3600 < 0 THEN 0.0 ELSE m.flow * 3600 END) * 24 AS flow_m3d
FROM members m
JOIN complete c USING (reach_id, issue_date, valid_time)
WHERE m.member <= 51
GROUP BY ALL
