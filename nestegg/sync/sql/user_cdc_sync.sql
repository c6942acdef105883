{{synced_users}}
