"""Market models: staging, intermediate, marts, checks and reports.

Each function takes DataFrames and returns a lazy DataFrame, so a caller can
compose them into a single Catalyst plan per written table.
"""
