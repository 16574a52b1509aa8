SELECT * EXCLUDE (body), CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS payload
FROM api_responses
