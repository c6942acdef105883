LEFT JOIN raw_savings_plan AS p ON p.plan_id = t.plan_id LEFT JOIN raw_users AS u ON u.uid = p.customer_uid
