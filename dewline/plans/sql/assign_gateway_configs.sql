-- uses: classify_config_requests as asking, assigned_documents
SELECT request_id, mac, config_name, resolved_by FROM assigned_documents
