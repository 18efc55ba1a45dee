"""Batch jobs that combine sources, operators and sinks with validation and rerun handling."""
