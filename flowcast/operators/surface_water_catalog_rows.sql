-- Surface-water catalog rows of requested stations.
SELECT catalog_row, dbkey, station_id, param, latitude, longitude FROM station_catalog
WHERE category = 'SW' AND station_id IN (SELECT station_id FROM stations)
