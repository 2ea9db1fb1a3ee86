"""Structured Streaming jobs.

Each job takes streaming DataFrames and an output folder, and returns a ``StreamJob`` that the caller
either runs continuously or triggers on a schedule to process the available input.
"""
