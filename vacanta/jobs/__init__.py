"""Batch jobs that read sources, apply transformations, write to storage and report results."""
