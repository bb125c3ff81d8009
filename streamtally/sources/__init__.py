"""Readers and writers: feed tables, record streams, topics and document stores."""
