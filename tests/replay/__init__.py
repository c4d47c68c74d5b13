"""Brute-force reference implementations of the jobs, processing one row at a time in plain Python.

Each takes the tables as lists of rows and yields the expected output rows for the job of the same name.
"""
