SELECT plan_id, customer_uid, product_type, amount FROM savings_plan WHERE status = 'active' ORDER BY plan_id LIMIT 50
