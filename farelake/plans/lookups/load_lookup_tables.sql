-- One row per document and all-digit key; of two keys with one value, the later wins.
SELECT
    doc_name,
    try_cast(entry.key AS BIGINT) AS code,
    if(doc_name = 'zones.json', entry.value ->> 'zone', entry.value ->> '$') AS label,
    if(doc_name = 'zones.json', entry.value ->> 'borough', NULL) AS borough
FROM lookup_docs, json_each(json_text) AS entry
WHERE doc_name IN ('zones.json', 'payment_types.json', 'rate_codes.json')
    AND regexp_full_match(entry.key, '[0-9]+')
    AND try_cast(entry.key AS BIGINT) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doc_name, try_cast(entry.key AS BIGINT) ORDER BY entry.id DESC) = 1
