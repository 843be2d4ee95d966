"""Continuous variants of the pipeline on Structured Streaming.

Every job records its progress in a checkpoint folder given by the caller, so
a stopped job resumes where it left off; per-batch writes are idempotent, so a
batch replayed after a failure leaves the same stored rows.
"""
