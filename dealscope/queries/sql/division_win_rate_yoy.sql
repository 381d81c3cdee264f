WITH yearly AS (
    SELECT division, year, count(*) AS decided_deals, nullif(avg(is_won), 0) AS win_rate,
           avg(total_days_in_funnel) FILTER (is_won = 1) AS avg_days_to_close
    FROM dated_decisions
    GROUP BY division, year
)
SELECT
    this.* EXCLUDE (avg_days_to_close),
    earlier.win_rate AS prior_year_win_rate,
    if(coalesce(this.win_rate, earlier.win_rate) IS NULL, NULL, ifnull(this.win_rate, 0) - ifnull(earlier.win_rate, 0))
        AS yoy_change,
    this.avg_days_to_close
FROM yearly this
LEFT JOIN yearly earlier ON earlier.division IS NOT DISTINCT FROM this.division AND earlier.year = this.year - 1
