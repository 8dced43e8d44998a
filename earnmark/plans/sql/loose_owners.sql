SELECT TRY_CAST(regexp_extract(order_ref, '^ *\+?([0-9]+)', 1) AS BIGINT) AS order_id,
       order_ref, sales_user_id
FROM order_owner
