WITH members AS (
    SELECT
        unnest(['agent', 'division', 'region', 'industry', 'total']) AS dimension,
        unnest([owner_user_id, division, deal.region, industry, NULL]) AS member,
        deal.created_date, is_won
    FROM dated_decisions deal
    LEFT JOIN stg_accounts USING (account_id)
),
periods AS (
    SELECT dimension, member, grain, date_trunc(grain, created_date)::DATE AS period_start,
           count(*) AS decided_deals, nullif(avg(is_won), 0) AS win_rate
    FROM members, (VALUES ('year'), ('month')) grains (grain)
    GROUP BY ALL
),
moved AS (
    SELECT * REPLACE ((period_start + INTERVAL 1 YEAR)::DATE AS period_start)
    FROM periods
    WHERE year(period_start) < 2025
)
SELECT
    coalesce(this.dimension, earlier.dimension) AS dimension,
    coalesce(this.member, earlier.member) AS member,
    coalesce(this.grain, earlier.grain) AS grain,
    coalesce(this.period_start, earlier.period_start) AS period_start,
    this.decided_deals, this.win_rate, earlier.win_rate AS prior_year_win_rate,
    if(coalesce(this.win_rate, earlier.win_rate) IS NULL, NULL, ifnull(this.win_rate, 0) - ifnull(earlier.win_rate, 0))
        AS yoy_change
FROM periods this
FULL JOIN moved earlier
    ON earlier.dimension = this.dimension AND earlier.member IS NOT DISTINCT FROM this.member
    AND earlier.grain = this.grain AND earlier.period_start = this.period_start
