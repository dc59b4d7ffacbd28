"""Readers and writers for Parquet tables, raw dataset folder trees and GeoJSON.

Writers never overwrite or delete data. Tables are created or appended to, and a modified table is
written to a new location.
"""
