"""Spark jobs for a video-ranking feed: parse, count, keep running totals and offsets.

Batch jobs live in :mod:`streamtally.plans`, streaming jobs in
:mod:`streamtally.streaming`; both are built from the column functions in
:mod:`streamtally.functions` and the DataFrame operators in
:mod:`streamtally.operators`.
"""
