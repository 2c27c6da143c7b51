-- The records of well-formed payloads. "number" holds each field's value as a decimal number, if it is one.
-- with: json_payloads
SELECT *, map_from_entries([
    (field, TRY_CAST(regexp_extract(record ->> field, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE))
    FOR field IN json_keys(record)
]) AS number
FROM (
    SELECT origin, id, channel, arrived_at, unnest(records) AS record, generate_subscripts(records, 1)::INT AS position
    FROM (SELECT *, TRY(json_extract(body, '$[*]')) AS records FROM json_payloads WHERE well_formed)
)
