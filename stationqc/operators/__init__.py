"""Reusable DataFrame operators on time series keyed by ``station`` and ``ts``.

No operator puts all readings of a station into one task. Order-dependent operations are partitioned
into two-week blocks, which share context through overlapping rows or one summary row per block.
"""
