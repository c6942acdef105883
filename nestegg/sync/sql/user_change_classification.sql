SELECT uid, doc_id, documents, action FROM ({{classified_users}})
