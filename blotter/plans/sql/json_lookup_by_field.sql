SELECT * FROM incident_feed WHERE primary_type = 'THEFT'
