"""Batch jobs. Each takes paths and table names, writes its outputs and is safe to rerun."""
