"""Structured Streaming jobs over a parquet landing folder.

Every job keeps its progress in a checkpoint folder and stores each micro-batch in a
folder of its own, so stopping and restarting a job changes nothing in its result.
"""
