"""Structured Streaming jobs that update tables incrementally.

Events can arrive weeks late and none may be dropped, so no watermark could safely evict Spark's state. The jobs keep
their state in tables instead, where old dates add no processing cost until a late event affects them.
"""
