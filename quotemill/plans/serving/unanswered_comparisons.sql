-- with: request_coverage, indexed_comparison
SELECT request_id, if(assets > 0, 'no_data', outcome) AS reason
FROM request_coverage JOIN api_requests USING (request_id) ANTI JOIN indexed_comparison USING (request_id)
WHERE route = 'comparison'
