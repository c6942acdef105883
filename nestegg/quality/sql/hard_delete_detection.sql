SELECT 'raw_users' AS table_name, uid AS row_id, extracted_at, false AS was_soft_deleted
FROM raw_users ANTI JOIN (SELECT {{parsed_document_columns}} FROM user_documents) USING (uid)
UNION ALL
SELECT 'raw_savings_plan', plan_id, extracted_at, deleted_at IS NOT NULL
FROM raw_savings_plan ANTI JOIN savings_plan USING (plan_id)
UNION ALL
SELECT 'raw_savingstransaction', txn_id, extracted_at, deleted_at IS NOT NULL
FROM raw_savingstransaction ANTI JOIN savingstransaction USING (txn_id)
