"""Structured Streaming versions of the incremental jobs.

Every job reads a folder of Parquet files as a stream, keeps its progress and
state in a checkpoint folder, and runs with ``availableNow`` so one call
processes everything that has arrived and stops.  Calling it again with the
same checkpoint continues where it stopped: nothing is lost or repeated.
"""
