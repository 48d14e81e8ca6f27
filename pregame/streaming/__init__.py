"""Structured Streaming jobs that update tables incrementally.

Duplicates and late games can arrive months apart, so these jobs set no watermark. Late rows are never
dropped, and results do not depend on arrival order or micro-batch boundaries.
"""
