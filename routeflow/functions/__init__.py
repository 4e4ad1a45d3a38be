"""Column expressions shared by the jobs (parsing and encoding of reports)."""
