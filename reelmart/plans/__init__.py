"""Batch jobs that read input paths, write tables and can be rerun after an interruption."""
