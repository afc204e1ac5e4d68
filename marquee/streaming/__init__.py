"""Structured Streaming versions of the cleaning job and the fetch-log counts.

Each job reads its input table as a file stream, keeps progress and state in
a checkpoint folder (so a restart neither loses nor repeats input), and
writes with an exactly-once sink.
"""
