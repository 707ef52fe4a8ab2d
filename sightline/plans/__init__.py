"""Warehouse jobs: composed operator plans over an on-disk Parquet warehouse."""
