"""Structured Streaming jobs that incrementally update tables.

Each job processes all available input and then returns its table. The table and checkpoint are
stored under ``work_dir``; rerunning with the same directory, after an interruption or when new
files have landed, resumes from the checkpoint. Statistics are revised years after the fact, so no
job sets a watermark and late data is never dropped.
"""
