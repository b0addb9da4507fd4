-- uses: requested_per_client
SELECT *, total_requested // 100000 AS units FROM requested_per_client
