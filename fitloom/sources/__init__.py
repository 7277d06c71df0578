"""Readers and writers for tables, raw text files, prediction files, models and logs."""
