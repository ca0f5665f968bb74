"""Batch jobs. Each takes its sources and targets as arguments and is safe to rerun."""
