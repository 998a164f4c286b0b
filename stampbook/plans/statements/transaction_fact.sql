-- The day's transactions, once for each receipt of the same day and each holder of its card.
-- A transaction that never had a receipt stays; one with receipts on other days only is left out.
--
-- The two cases are separate joins. For the second, the day's ids set bits in a bitmap of fixed
-- size, which drops nearly all of the receipt history before it is shuffled. Neither the bitmap nor
-- the salts change a row: those spread the target's skewed keys over all tasks.
WITH sale AS (
    SELECT * FROM SB WHERE ins_dt = :run_date
),
any_scan AS (
    SELECT *, text_to_bigint(sblp_transaction_id) AS app_transaction_id FROM OL
),
scan AS (
    SELECT
        *,
        one_salt('card', loyalty_id, sblp_transaction_id) AS card_salt,
        one_salt('scan', app_transaction_id, mobile_uid) AS scan_salt
    FROM any_scan
    WHERE ins_dt = :run_date
),
holder AS (
    SELECT lty_id AS loyalty_id, salt AS card_salt, cnsm_id
    FROM REGIS_DIM, LATERAL each_salt('card', lty_id)
    WHERE NOT is_hot('holder', lty_id)
),
held_scan AS (
    SELECT app_transaction_id, salt AS sale_salt, scan_salt, struct(scan.*, cnsm_id) AS receipt
    FROM scan LEFT JOIN holder USING (loyalty_id, card_salt),
        LATERAL each_salt('sale', app_transaction_id)
),
pair AS (
    SELECT salted.* EXCEPT (scan_salt), receipt, salt AS holder_salt
    FROM (
        SELECT
            sale.*,
            one_salt('sale', app_transaction_id, activity_timestamp) AS sale_salt,
            salt AS scan_salt
        FROM sale, LATERAL each_salt('scan', app_transaction_id)
    ) AS salted
    JOIN held_scan USING (app_transaction_id, sale_salt, scan_salt),
        LATERAL each_salt('holder', receipt.loyalty_id)
),
-- A card with very many holders meets them last, so the rows that it multiplies are not shuffled.
-- Without such a card, Spark leaves this join out.
crowd AS (
    SELECT lty_id, salt AS card_salt, one_salt('holder', lty_id, cnsm_id) AS crowd_salt, cnsm_id
    FROM REGIS_DIM, LATERAL each_salt('card', lty_id)
    WHERE is_hot('holder', lty_id)
),
sale_bits AS (
    SELECT
        pmod(shiftright(app_transaction_id, 6), 4194301) AS word,
        bit_or(shiftleft(1L, int(app_transaction_id & 63))) AS bits
    FROM sale
    GROUP BY word
),
scanned_id AS (
    SELECT /*+ BROADCAST(sale_bits) */ DISTINCT app_transaction_id
    FROM any_scan SEMI JOIN sale_bits
        ON word = pmod(shiftright(app_transaction_id, 6), 4194301)
        AND getbit(bits, int(app_transaction_id & 63)) = 1
),
ever_scanned AS (
    SELECT app_transaction_id, salt AS sale_salt
    FROM scanned_id, LATERAL each_salt('sale', app_transaction_id)
),
line AS (
    SELECT pair.* EXCEPT (holder_salt), coalesce(receipt.cnsm_id, crowd.cnsm_id) AS cnsm_id
    FROM pair LEFT JOIN crowd
        ON lty_id = receipt.loyalty_id AND card_salt = receipt.card_salt
        AND crowd_salt = holder_salt
    WHERE lty_id IS NOT NULL OR NOT is_hot('holder', receipt.loyalty_id)
    UNION ALL
    SELECT salted.*, NULL, NULL
    FROM (
        SELECT *, one_salt('sale', app_transaction_id, activity_timestamp) AS sale_salt FROM sale
    ) AS salted
    ANTI JOIN ever_scanned USING (app_transaction_id, sale_salt)
)
SELECT
    fn_uuid() AS rtl_txn_key,
    string(app_transaction_id) AS txn_id,
    coalesce(array_size(split(receipt.products, ',')), -1) AS txn_item_qty,
    transaction_point_value AS txn_loy_val_std_ccy,
    0 AS txn_gross_mny_std_ccy,
    transaction_retail_value AS txn_gross_mny_lcl_ccy,
    -1 AS mny_lcl_ccy_type_key,
    transaction_external_reference AS rtl_txn_type_key,
    activity_timestamp AS txn_ts,
    date(activity_timestamp) AS txn_dt_key,
    hour(activity_timestamp) AS txn_tm_hour,
    minute(activity_timestamp) AS txn_tm_minute,
    second(activity_timestamp) AS txn_tm_second,
    '-1' AS chnl_key,
    cnsm_id,
    '@NULL@' AS rtl_txn_ext_dec_1,
    '@NULL@' AS rtl_txn_ext_dec_2,
    receipt.base_point_value AS rtl_txn_ext_dec_3,
    receipt.mobile_uid AS rtl_txn_ext_char_1,
    receipt.mobile_os AS rtl_txn_ext_char_2,
    receipt.products AS rtl_txn_ext_char_3,
    receipt.receipt_status AS rtl_txn_ext_char_4,
    text_to_bigint(receipt.msg_code) AS rtl_txn_ext_char_5,
    ins_dt AS ins_ts
FROM line
