"""Slow, plain Python versions of the jobs, sharing no code with them.

Each function takes whole tables as lists of dicts and returns the expected rows as tuples.
"""
