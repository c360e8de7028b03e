-- Share of the 51 members above 95 % of the reach's simulated days of the month.
-- Reads daily_forecasts (the daily run) and flow_curves (monthly distribution curves).
SELECT f.station_id, f.reach_id, f.issue_date, f.date, c.threshold AS threshold_m3d,
       len(list_filter([*COLUMNS('ensemble_.*')], lambda v: v > c.threshold * (1 + 1e-9))) / 51.0 AS exceed_share
FROM daily_forecasts f
JOIN (SELECT series_id, month, 86400 * min(flow_m3s) AS threshold
      FROM flow_curves WHERE series_kind = 'simulated' AND cdf >= 0.95 GROUP BY ALL) c
  ON c.series_id = f.reach_id::VARCHAR AND c.month = month(f.date)
WHERE f.ensemble_01_m3d IS NOT NULL
