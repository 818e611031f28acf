SELECT file_name, record_no, if(json_type(record) = 'OBJECT', record::VARCHAR, NULL) AS record FROM landed_records
