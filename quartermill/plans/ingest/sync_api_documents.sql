SELECT * FROM synced_documents
