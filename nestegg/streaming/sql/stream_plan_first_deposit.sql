SELECT opened.plan_id, opened_at, count(DISTINCT txn_id) AS deposits, min(captured_at) AS first_deposit_at
FROM (SELECT plan_id, min(captured_at) AS opened_at FROM plan_changes GROUP BY plan_id) AS opened
LEFT JOIN transaction_changes AS paid
    ON paid.plan_id = opened.plan_id AND deleted_at IS NULL AND lower(side) = 'buy'
    AND captured_at BETWEEN opened_at AND opened_at + INTERVAL 7 DAY
WHERE opened_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00'
GROUP BY 1, 2
