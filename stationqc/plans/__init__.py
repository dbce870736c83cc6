"""Data products and reports, implemented as DataFrame transformations.

``records`` always refers to the raw ten-minute table: ``seq``, ``station``, ``ts``, ``received_at`` and
the channels as written by the logger. The ``sql`` directory has equivalent queries in plain SQL.
"""
