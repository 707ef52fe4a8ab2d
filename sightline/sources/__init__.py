"""Typed reads and writes of the warehouse's inputs and tables."""
