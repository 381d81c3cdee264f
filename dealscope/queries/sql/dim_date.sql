SELECT
    strftime(d, '%Y%m%d')::INTEGER AS date_sk,
    d AS date_day,
    year(d)::INTEGER AS year,
    quarter(d)::INTEGER AS quarter,
    month(d)::INTEGER AS month,
    monthname(d) AS month_name,
    week(d)::INTEGER AS week_of_year,
    dayofweek(d)::INTEGER AS day_of_week,
    isodow(d) > 5 AS is_weekend,
    quarter(d + 14) != quarter(d) AS is_fiscal_quarter_end,
    day(d + 1) = 1 AS is_month_end,
    year(d)::INTEGER AS fiscal_year,
    format('FY{}-Q{}', year(d), quarter(d)) AS fiscal_quarter_label,
    (SELECT count(*) FROM stg_opportunities WHERE created_date = d) AS deals_created
FROM (SELECT DATE '2015-01-01' + range::INTEGER AS d FROM range(4018))
