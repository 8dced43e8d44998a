SELECT DISTINCT list_name, TRY_CAST(split_part(trim(entry_text), '.', 1) AS BIGINT) AS listed_id
FROM exclusion_lists
WHERE regexp_full_match(entry_text, ' *[+-]?[0-9]+(\.[0-9]*)? *') AND listed_id IS NOT NULL
