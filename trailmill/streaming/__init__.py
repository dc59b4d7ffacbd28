"""Structured Streaming jobs that keep tables up to date.

Results are independent of micro-batch boundaries and job restarts.
"""
