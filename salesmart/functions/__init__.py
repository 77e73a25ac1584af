"""Column expressions: cleaning, parsing and recoding rules used by the jobs."""
