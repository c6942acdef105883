WITH starts AS (
    SELECT *
    FROM (
        SELECT DISTINCT
            plan_id, change_id, captured_at,
            {
                user_id: customer_uid, plan_type: product_type, target_amount: amount, frequency: frequency,
                start_date: start_date, end_date: end_date, status: status, is_deleted: deleted_at IS NOT NULL
            } AS tracked
        FROM plan_changes
    )
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY plan_id ORDER BY change_id)
)
SELECT
    plan_id,
    (row_number() OVER life)::INTEGER AS version,
    tracked.*,
    captured_at AS valid_from,
    lead(captured_at) OVER life AS valid_to,
    lead(change_id) OVER life IS NULL AS is_current
FROM starts
WINDOW life AS (PARTITION BY plan_id ORDER BY change_id)
