SELECT * FROM range_answer
