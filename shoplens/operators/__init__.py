"""Relational jobs on DataFrames: each function takes and returns DataFrames."""
