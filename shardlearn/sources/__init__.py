"""Readers that turn stored tables and files into validated DataFrames."""
