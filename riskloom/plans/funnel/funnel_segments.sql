SELECT *, (row_number() OVER (
    PARTITION BY dimension ORDER BY converted / total_users DESC, segment))::INT AS position
FROM {{conversion_by_attribute}}
WHERE dimension <> 'variant'
