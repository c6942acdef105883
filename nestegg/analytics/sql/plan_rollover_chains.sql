WITH RECURSIVE
    links AS (
        SELECT later.plan_id, first(earlier.plan_id ORDER BY earlier.end_date DESC, earlier.plan_id) AS previous_plan_id
        FROM raw_savings_plan AS later
        LEFT JOIN raw_savings_plan AS earlier
            ON earlier.customer_uid = later.customer_uid AND earlier.product_type = later.product_type
            AND earlier.start_date < later.start_date AND later.start_date - earlier.end_date BETWEEN 0 AND 7
        GROUP BY 1
    ),
    chains AS (
        SELECT *, plan_id AS first_plan_id, 0 AS renewals FROM links WHERE previous_plan_id IS NULL
        UNION ALL
        SELECT links.*, first_plan_id, renewals + 1 FROM links JOIN chains ON chains.plan_id = links.previous_plan_id
    )
SELECT *, count(*) OVER (PARTITION BY first_plan_id) AS chain_plans FROM chains
