SELECT DISTINCT location_description FROM incidents
