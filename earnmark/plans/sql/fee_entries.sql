SELECT order_id, row_seq, replace(lower(attr_key), 'fee', '') AS fee_kind,
       CASE WHEN regexp_full_match(attr_value, ' *[+-]?[0-9]{1,12}(\.[0-9]{1,2})? *')
            THEN trim(attr_value)::DECIMAL(18, 2) END AS fee
FROM order_attributes
WHERE lower(attr_key) IN ('consultationfee', 'conciergefee') AND order_id IS NOT NULL
