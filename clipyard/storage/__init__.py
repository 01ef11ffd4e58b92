"""Crash-safe Parquet table storage and export to relational databases."""
