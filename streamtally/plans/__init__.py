"""Batch jobs, one function per job taking (spark, feed folder)."""
