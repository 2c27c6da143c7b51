-- with: request_coverage, price_points
SELECT request_id, if(outcome = 'empty_range', 'no_data', outcome) AS reason
FROM request_coverage JOIN api_requests USING (request_id) ANTI JOIN price_points USING (request_id)
WHERE route = 'prices'
