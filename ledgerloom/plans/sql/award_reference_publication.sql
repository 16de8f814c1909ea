SELECT * FROM award_reference_runs WHERE run_date = (SELECT max(run_date) FROM award_reference_runs)
