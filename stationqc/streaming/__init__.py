"""Structured Streaming jobs that incrementally update tables as deliveries arrive.

Rows can arrive months late and must not be dropped, so no job sets a watermark. State that grows with
the readings is therefore kept in partitioned tables instead of the state store. Results do not depend
on arrival order or batch size, and every job can be stopped and restarted.
"""
