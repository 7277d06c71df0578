"""Incremental versions of the jobs, built on Structured Streaming.

Each function takes a streaming DataFrame and an output directory, processes all available data, and
returns the table it maintains. A rerun with the same directory resumes from the checkpoint without
losing or duplicating rows.
"""
