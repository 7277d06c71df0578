"""Schedulable batch jobs. Each takes input and output paths and has its own CLI subcommand."""
