-- Validation status and missing-member count of each distinct landed ensemble row.
WITH landed AS (
    SELECT DISTINCT ON (reach_id, issue_date, valid_time, landed_at) * FROM forecast_ensembles
),
timed AS (
    SELECT l.*, (epoch_us(valid_time) - epoch_us(CAST(issue_date AS TIMESTAMP))) AS us, max(landed_at) OVER (PARTITION BY reach_id, issue_date) AS last_landed
    FROM landed l
)
SELECT reach_id, issue_date, valid_time, landed_at,
       CASE WHEN reach_id NOT IN (SELECT reach_id FROM reaches) THEN 'unknown_reach'
            WHEN NOT (us % 3600000000 = 0 AND (
                     (us // 3600000000 BETWEEN 0 AND 90)
                  OR (us // 3600000000 BETWEEN 93 AND 144 AND (us // 3600000000) % 3 = 0)
                  OR (us // 3600000000 BETWEEN 150 AND 360 AND (us // 3600000000) % 6 = 0))) THEN 'off_grid'
            WHEN landed_at < last_landed THEN 'superseded'
            WHEN NOT EXISTS (SELECT 1 FROM forecast_stats s WHERE s.reach_id = timed.reach_id AND s.issue_date = timed.issue_date) THEN 'no_stats'
            ELSE 'accepted' END AS status,
       CAST(CAST((ensemble_01_m3s IS NULL OR isnan(ensemble_01_m3s)) AS INTEGER)
           + CAST((ensemble_02_m3s IS NULL OR isnan(ensemble_02_m3s)) AS INTEGER)
           + CAST((ensemble_03_m3s IS NULL OR isnan(ensemble_03_m3s)) AS INTEGER)
           + CAST((ensemble_04_m3s IS NULL OR isnan(ensemble_04_m3s)) AS INTEGER)
           + CAST((ensemble_05_m3s IS NULL OR isnan(ensemble_05_m3s)) AS INTEGER)
           + CAST((ensemble_06_m3s IS NULL OR isnan(ensemble_06_m3s)) AS INTEGER)
           + CAST((ensemble_07_m3s IS NULL OR isnan(ensemble_07_m3s)) AS INTEGER)
           + CAST((ensemble_08_m3s IS NULL OR isnan(ensemble_08_m3s)) AS INTEGER)
           + CAST((ensemble_09_m3s IS NULL OR isnan(ensemble_09_m3s)) AS INTEGER)
           + CAST((ensemble_10_m3s IS NULL OR isnan(ensemble_10_m3s)) AS INTEGER)
           + CAST((ensemble_11_m3s IS NULL OR isnan(ensemble_11_m3s)) AS INTEGER)
           + CAST((ensemble_12_m3s IS NULL OR isnan(ensemble_12_m3s)) AS INTEGER)
           + CAST((ensemble_13_m3s IS NULL OR isnan(ensemble_13_m3s)) AS INTEGER)
           + CAST((ensemble_14_m3s IS NULL OR isnan(ensemble_14_m3s)) AS INTEGER)
           + CAST((ensemble_15_m3s IS NULL OR isnan(ensemble_15_m3s)) AS INTEGER)
           + CAST((ensemble_16_m3s IS NULL OR isnan(ensemble_16_m3s)) AS INTEGER)
           + CAST((ensemble_17_m3s IS NULL OR isnan(ensemble_17_m3s)) AS INTEGER)
           + CAST((ensemble_18_m3s IS NULL OR isnan(ensemble_18_m3s)) AS INTEGER)
           + CAST((ensemble_19_m3s IS NULL OR isnan(ensemble_19_m3s)) AS INTEGER)
           + CAST((ensemble_20_m3s IS NULL OR isnan(ensemble_20_m3s)) AS INTEGER)
           + CAST((ensemble_21_m3s IS NULL OR isnan(ensemble_21_m3s)) AS INTEGER)
           + CAST((ensemble_22_m3s IS NULL OR isnan(ensemble_22_m3s)) AS INTEGER)
           + CAST((ensemble_23_m3s IS NULL OR isnan(ensemble_23_m3s)) AS INTEGER)
           + CAST((ensemble_24_m3s IS NULL OR isnan(ensemble_24_m3s)) AS INTEGER)
           + CAST((ensemble_25_m3s IS NULL OR isnan(ensemble_25_m3s)) AS INTEGER)
           + CAST((ensemble_26_m3s IS NULL OR isnan(ensemble_26_m3s)) AS INTEGER)
           + CAST((ensemble_27_m3s IS NULL OR isnan(ensemble_27_m3s)) AS INTEGER)
           + CAST((ensemble_28_m3s IS NULL OR isnan(ensemble_28_m3s)) AS INTEGER)
           + CAST((ensemble_29_m3s IS NULL OR isnan(ensemble_29_m3s)) AS INTEGER)
           + CAST((ensemble_30_m3s IS NULL OR isnan(ensemble_30_m3s)) AS INTEGER)
           + CAST((ensemble_31_m3s IS NULL OR isnan(ensemble_31_m3s)) AS INTEGER)
           + CAST((ensemble_32_m3s IS NULL OR isnan(ensemble_32_m3s)) AS INTEGER)
           + CAST((ensemble_33_m3s IS NULL OR isnan(ensemble_33_m3s)) AS INTEGER)
           + CAST((ensemble_34_m3s IS NULL OR isnan(ensemble_34_m3s)) AS INTEGER)
           + CAST((ensemble_35_m3s IS NULL OR isnan(ensemble_35_m3s)) AS INTEGER)
           + CAST((ensemble_36_m3s IS NULL OR isnan(ensemble_36_m3s)) AS INTEGER)
           + CAST((ensemble_37_m3s IS NULL OR isnan(ensemble_37_m3s)) AS INTEGER)
           + CAST((ensemble_38_m3s IS NULL OR isnan(ensemble_38_m3s)) AS INTEGER)
           + CAST((ensemble_39_m3s IS NULL OR isnan(ensemble_39_m3s)) AS INTEGER)
           + CAST((ensemble_40_m3s IS NULL OR isnan(ensemble_40_m3s)) AS INTEGER)
           + CAST((ensemble_41_m3s IS NULL OR isnan(ensemble_41_m3s)) AS INTEGER)
           + CAST((ensemble_42_m3s IS NULL OR isnan(ensemble_42_m3s)) AS INTEGER)
           + CAST((ensemble_43_m3s IS NULL OR isnan(ensemble_43_m3s)) AS INTEGER)
           + CAST((ensemble_44_m3s IS NULL OR isnan(ensemble_44_m3s)) AS INTEGER)
           + CAST((ensemble_45_m3s IS NULL OR isnan(ensemble_45_m3s)) AS INTEGER)
           + CAST((ensemble_46_m3s IS NULL OR isnan(ensemble_46_m3s)) AS INTEGER)
           + CAST((ensemble_47_m3s IS NULL OR isnan(ensemble_47_m3s)) AS INTEGER)
           + CAST((ensemble_48_m3s IS NULL OR isnan(ensemble_48_m3s)) AS INTEGER)
           + CAST((ensemble_49_m3s IS NULL OR isnan(ensemble_49_m3s)) AS INTEGER)
           + CAST((ensemble_50_m3s IS NULL OR isnan(ensemble_50_m3s)) AS INTEGER)
           + CAST((ensemble_51_m3s IS NULL OR isnan(ensemble_51_m3s)) AS INTEGER) AS INTEGER) AS n_missing
FROM timed
