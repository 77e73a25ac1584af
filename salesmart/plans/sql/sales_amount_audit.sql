SELECT outcome, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT sls_ord_num) AS BIGINT) AS orders
FROM (
    SELECT sls_ord_num,
           CASE WHEN amount IS NULL THEN 'no_amount'
                WHEN price IS NULL OR qty IS NULL THEN 'no_price_or_quantity'
                WHEN amount <> CAST(price AS BIGINT) * CAST(qty AS BIGINT) THEN 'mismatch'
                ELSE 'ok' END AS outcome
    FROM (
        SELECT sls_ord_num,
               CASE WHEN regexp_full_match(sls_sales, '\s*[+-]?[0-9]+\s*')
                    THEN TRY_CAST(trim(sls_sales) AS BIGINT) END AS amount,
               CASE WHEN regexp_full_match(sls_price, '\s*[+-]?[0-9]+\s*')
                    THEN TRY_CAST(trim(sls_price) AS INTEGER) END AS price,
               CASE WHEN regexp_full_match(sls_quantity, '\s*[+-]?[0-9]+\s*')
                    THEN TRY_CAST(trim(sls_quantity) AS INTEGER) END AS qty
        FROM crm_sales
    )
)
GROUP BY outcome
