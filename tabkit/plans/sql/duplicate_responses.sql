-- Response ids stored more than once, with their number of copies.
SELECT response_id, CAST(count(*) AS BIGINT) AS copies FROM screening_responses GROUP BY response_id HAVING count(*) > 1
