SELECT * FROM headline_answer ORDER BY year
