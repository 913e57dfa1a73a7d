"""End-to-end jobs that start from the raw dump."""
