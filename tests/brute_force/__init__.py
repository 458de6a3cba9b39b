"""Brute-force reference implementations of the jobs, computed row by row in plain Python.

Each function named after a job takes the input tables and returns that job's expected rows.
"""
