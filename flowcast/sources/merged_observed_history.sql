-- Observed history with the latest download's values per file and day.
SELECT source_file, date, flow_cmd, qualifier, downloaded_on FROM (
    SELECT o.*, row_number() OVER (PARTITION BY source_file, date ORDER BY downloaded_on DESC) AS rn
    FROM observed_flow o
) WHERE rn = 1
