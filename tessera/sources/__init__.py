"""Readers that turn stored files and tables into DataFrames."""
