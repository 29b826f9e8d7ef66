-- Responses per whole number of days between submission and arrival.
SELECT CAST(floor((epoch_us(received_at) - epoch_us(submitted_at)) / 86400000000) AS INTEGER) AS days_late,
       CAST(count(*) AS BIGINT) AS responses
FROM screening_responses
GROUP BY 1
