"""School admissions: loading, cleaning and summarizing self-reported results."""
