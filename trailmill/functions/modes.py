"""Collation for comparing manually entered transportation modes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def collate_ci_ai(mode: Column | str = "transportation_mode") -> Column:
    """Apply a case- and accent-insensitive collation to the mode, so that 'Bus' equals 'bús'."""
    return F.collate(mode, "UNICODE_CI_AI")
