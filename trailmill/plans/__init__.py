"""Reusable Spark query patterns shared by the operators. None of them is specific to GPS data."""
