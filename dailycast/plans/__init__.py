"""End-to-end jobs that read the input tables from a folder and return one DataFrame each."""
