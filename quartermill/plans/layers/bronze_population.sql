SELECT * FROM sound_records
