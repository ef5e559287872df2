"""Batch jobs that read from input paths and write results to output directories."""
