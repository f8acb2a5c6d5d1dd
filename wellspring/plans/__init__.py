"""End-to-end jobs over the survey tables, one function per named query."""
