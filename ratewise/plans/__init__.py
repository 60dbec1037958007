"""End-to-end jobs that read the input tables and write their results."""
