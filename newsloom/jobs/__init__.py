"""Batch jobs that orchestrate sources, operators and sinks."""
