SELECT * EXCLUDE (is_3ds, dispute_filed) FROM {{chargeback_facts}}
