SELECT * FROM incident_feed WHERE year = '2015'
