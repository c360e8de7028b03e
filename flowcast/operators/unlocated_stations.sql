-- Requested stations with no registry reach and no surface-water catalog row.
SELECT DISTINCT station_id FROM stations
WHERE station_id NOT IN (SELECT station_id FROM reach_registry)
  AND station_id NOT IN (SELECT station_id FROM station_catalog WHERE category = 'SW')
