"""Column expressions built from native Spark functions.

Functions applied to dozens of channels at once take column *names* and use SQL expressions
to reduce the time spent building wide query plans.
"""
