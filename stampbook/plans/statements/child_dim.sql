-- One row per consumer and child in the day's extract, exactly as delivered. A consumer without
-- children has a row whose child columns are null.
WITH child AS (
    SELECT regis_cnsm_id, regis_cty_code, child_id, child_nb, child_gender, ins_dt
    FROM CP
    WHERE ins_dt = :run_date
    GROUP BY ALL
)
SELECT fn_uuid() AS child_key, child.*
FROM child
