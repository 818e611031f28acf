SELECT name, status, if(status = 'downloaded', fetched_size, landed_size) AS bytes_after FROM listed_files
