SELECT
    if(grouping(f.ml_split) = 1, 'all', ifnull(f.ml_split, 'unassigned')) AS ml_split,
    count(*) AS deals,
    count(target_is_won) AS labelled_deals,
    deals - labelled_deals AS unlabelled_deals,
    count(*) FILTER (target_is_won = 1) AS won_deals,
    count(*) FILTER (target_is_won = 0) AS lost_deals,
    won_deals / nullif(labelled_deals, 0) AS won_share,
    lost_deals / nullif(won_deals, 0) AS lost_per_won
FROM deal_features f
GROUP BY ROLLUP (f.ml_split)
