"""Structured Streaming jobs over the usage table.

Each stream stores its checkpoint in the warehouse under ``_checkpoints/<table>``. Always move or
reset a table and its checkpoint together. A restarted stream resumes from its checkpoint.
"""
