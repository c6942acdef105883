WITH
    trades AS (
        SELECT * FROM ({{live_transactions}})
        WHERE plan_id IS NOT NULL AND date_day IS NOT NULL AND amount > 0 AND rate > 0
            AND currency IN ('USD', 'GBP', 'EUR') AND side IN ('buy', 'sell')
    ),
    totals AS (
        SELECT
            *,
            sum(if(side = 'buy', amount, 0)) OVER so_far AS bought,
            sum(if(side = 'sell', amount, 0)) OVER so_far AS sold
        FROM trades
        WINDOW so_far AS (PARTITION BY plan_id, currency ORDER BY txn_timestamp, txn_id)
    ),
    coverage AS (
        SELECT *, sold - greatest(max(sold - bought) OVER so_far, 0) AS used
        FROM totals
        WINDOW so_far AS (PARTITION BY plan_id, currency ORDER BY txn_timestamp, txn_id)
    ),
    lots AS (
        SELECT
            *,
            (used - lag(used, 1, 0) OVER (holding ORDER BY txn_timestamp, txn_id))::DECIMAL(25, 2) AS covered,
            if(side = 'buy', least(amount, greatest(bought - max(used) OVER holding, 0)), 0)::DECIMAL(25, 2) AS held
        FROM coverage
        WINDOW holding AS (PARTITION BY plan_id, currency)
    ),
    closing AS (
        SELECT currency, quantile_disc(rate, 0.5) AS closing_rate
        FROM (SELECT * FROM trades QUALIFY date_day > max(date_day) OVER (PARTITION BY currency) - 7)
        GROUP BY currency
    )
SELECT
    plan_id,
    currency,
    sum(held) AS held_amount,
    sum(held * rate) AS held_cost,
    max(sold) - max(used) AS uncovered_amount,
    sum(if(side = 'sell', covered, held - amount) * rate) AS realised_gain,
    closing_rate,
    sum(held * (closing_rate - rate)) AS unrealised_gain
FROM lots JOIN closing USING (currency)
GROUP BY plan_id, currency, closing_rate
