"""Streaming jobs that incrementally update tables as new files arrive in a directory.

Each job processes all available files in its source directory, writes its tables and checkpoints
to its output directory, and returns. Rerun it to pick up new files or resume after an interruption.
"""
