SELECT
    md5(account_id) AS account_sk,
    a.*,
    h.* EXCLUDE (account_id) REPLACE (
        ifnull(total_deals_ever, 0) AS total_deals_ever,
        ifnull(total_won_deals, 0) AS total_won_deals,
        ifnull(client_win_rate, 0) AS client_win_rate,
        ifnull(client_is_new, 1) AS client_is_new,
        ifnull(total_lifetime_value, 0) AS total_lifetime_value,
        ifnull(total_active_deals, 0) AS total_active_deals
    )
FROM stg_accounts a LEFT JOIN client_deal_history h USING (account_id)
