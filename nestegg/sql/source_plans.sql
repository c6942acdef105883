SELECT * REPLACE (
    created_at::TIMESTAMPTZ AS created_at, updated_at::TIMESTAMPTZ AS updated_at, deleted_at::TIMESTAMPTZ AS deleted_at
)
FROM savings_plan
