-- One row per distinct registration in the day's extract. Codes become numbers before rows are
-- compared, so '07' and '7' are the same country.
WITH registration AS (
    SELECT DISTINCT
        regis_cnsm_id AS cnsm_id,
        text_to_smallint(regis_cty_code) AS cty_code,
        text_to_int(regis_id) AS regis_id,
        regis_date,
        regis_lty_id AS lty_id,
        regis_channel,
        regis_gender,
        regis_city,
        ins_dt
    FROM CP
    WHERE ins_dt = :run_date
)
SELECT fn_uuid() AS regis_key, registration.*
FROM registration
