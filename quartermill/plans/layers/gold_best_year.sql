SELECT * FROM best_year_answer
