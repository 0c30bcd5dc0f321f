"""End-to-end plans: jobs that start from a folder of raw tables and return a DataFrame."""
