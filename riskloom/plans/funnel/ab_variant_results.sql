SELECT segment AS ab_variant, * EXCLUDE (dimension, segment)
FROM {{conversion_by_attribute}}
WHERE dimension = 'variant'
