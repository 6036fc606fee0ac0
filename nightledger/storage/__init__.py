"""I/O for the job's own tables, small files and scratch space."""
