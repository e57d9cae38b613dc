SELECT partner_id, arg_min(body, response_id)::JSON -> 'data' AS details
FROM partner_responses
WHERE partner_id IS NOT NULL AND json_type(if(json_valid(body), body, '{}'), '$.data') = 'OBJECT'
GROUP BY partner_id
