{{similar_users}}
