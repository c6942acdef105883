u.uid || '_' || strftime(coalesce(u.updated_at, u.extracted_at), '%Y%m%d%H%M%S')
