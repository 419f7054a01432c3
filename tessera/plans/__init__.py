"""End-to-end jobs: each takes DataFrames (or a table folder) and returns a DataFrame."""
