SELECT
    md5(opportunity_id) AS opportunity_sk,
    ifnull(md5(account_id), 'f14cc5cdce0420f4a5a6b6d9d7b85f39') AS account_sk,
    ifnull(md5(owner_user_id), 'f14cc5cdce0420f4a5a6b6d9d7b85f39') AS user_sk,
    strftime(created_date, '%Y%m%d')::INTEGER AS created_date_sk,
    strftime(expected_close_date, '%Y%m%d')::INTEGER AS expected_close_date_sk,
    strftime(close_date_actual, '%Y%m%d')::INTEGER AS close_date_sk,
    *
FROM stg_opportunities
