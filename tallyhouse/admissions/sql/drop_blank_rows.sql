SELECT * FROM school_results WHERE submitted_at IS NOT NULL
