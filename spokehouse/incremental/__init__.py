"""Incremental loads that apply one batch to existing tables instead of rebuilding them.

Each job builds its table from the cleansed source if it is missing from the target, then applies
the batch. Jobs are idempotent: rerunning or restarting one produces the same rows.
"""
