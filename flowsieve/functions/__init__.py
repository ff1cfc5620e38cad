"""Column expressions: they build plans and never start a job."""
