CASE WHEN json_valid(document) THEN CASE WHEN json_type(document) = 'OBJECT' THEN document::JSON END END AS object,
CASE WHEN json_type(object, '$.Uid') = 'VARCHAR' THEN nullif(object ->> '$.Uid', '') END AS uid,
object ->> '$.firstName' AS first_name,
object ->> '$.lastName' AS last_name,
object ->> '$.occupation' AS occupation,
object ->> '$.state' AS state,
json_normalize(json_remove(object, '$._id'))::VARCHAR AS content
