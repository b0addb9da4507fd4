SELECT DISTINCT * FROM deferral_requests
