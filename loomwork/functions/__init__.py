"""Column expressions shared by the jobs (URL hosts, strict time parsing, ...)."""
