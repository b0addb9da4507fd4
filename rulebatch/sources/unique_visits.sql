SELECT DISTINCT * FROM visits
