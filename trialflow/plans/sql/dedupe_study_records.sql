SELECT record_id, received_at, nct_id, version_date, deliveries FROM dated
