"""Tables maintained incrementally by Structured Streaming from the edit and request logs.

Log records can arrive days late, out of order and duplicated, and none may be lost. A watermark
would drop late records, and without one Spark's state store would grow unbounded. These jobs
therefore keep their state in tables: each micro-batch reads the affected part and commits changes.
"""
