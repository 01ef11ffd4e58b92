"""Batch jobs and reports. Each entry point takes a SparkSession and a directory of tables."""
