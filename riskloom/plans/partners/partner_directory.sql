WITH pages AS (
    SELECT page, response_id, json_extract(if(json_valid(body), body, '{}'), '$.data[*]') AS entries
    FROM partner_responses WHERE page IS NOT NULL
), firsts AS (
    SELECT entry ->> 'id' AS partner_id, first(entry ORDER BY page, response_id, place) AS kept,
        min(page) AS first_page, count(*) AS listings
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM pages)
    WHERE json_type(entry, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
    GROUP BY 1
), texts AS (
    SELECT *, [if(json_type(kept, path) = 'VARCHAR', json_extract_string(kept, path), '')
        FOR path IN ['$.name', '$.surname', '$.email', '$.status', '$.custom_fields.country',
            '$.custom_fields.website', '$.created_at']] AS text
    FROM firsts
)
SELECT partner_id, trim(text[1] || ' ' || text[2], ' ') AS name, text[3] AS email,
    text[4] AS status, text[5] AS country, text[6] AS website,
    if(regexp_matches(text[7], '^\d{4}-\d\d-\d\dT.*(Z|[+-]\d\d(:?\d\d)?)$'),
        make_timestamp(epoch_us(try_cast(text[7] AS TIMESTAMPTZ))), NULL) AS joining_date,
    first_page, listings
FROM texts
