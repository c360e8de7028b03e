-- Outcomes of warning when at least min_members members exceed the outlook's threshold.
-- Reads outlook (high_flow_shares.sql), flow_curves and observed_days.
SELECT (o.date - o.issue_date)::INT AS lead_day, m.min_members::INT AS min_members,
       count(*) FILTER (o.exceed_share * 51 > m.min_members - 0.5 AND h.flow_cmd > h.threshold * (1 + 1e-9)) AS hits,
       count(*) FILTER (o.exceed_share * 51 > m.min_members - 0.5 AND NOT h.flow_cmd > h.threshold * (1 + 1e-9)) AS false_alarms,
       count(*) FILTER (o.exceed_share * 51 < m.min_members - 0.5 AND h.flow_cmd > h.threshold * (1 + 1e-9)) AS misses,
       count(*) FILTER (o.exceed_share * 51 < m.min_members - 0.5 AND NOT h.flow_cmd > h.threshold * (1 + 1e-9)) AS correct_rejections
FROM outlook o
JOIN (SELECT d.station_id, d.date, d.flow_cmd, c.threshold
      FROM observed_days d
      JOIN (SELECT series_id, month, 86400 * min(flow_m3s) AS threshold
            FROM flow_curves WHERE series_kind = 'observed' AND cdf >= 0.95 GROUP BY ALL) c
        ON c.series_id = d.station_id AND c.month = month(d.date)
      WHERE d.flow_cmd IS NOT NULL AND NOT isnan(d.flow_cmd)) h
  ON h.station_id = o.station_id AND h.date = o.date
CROSS JOIN (SELECT unnest(range(1, 52)) AS min_members) m
GROUP BY ALL
