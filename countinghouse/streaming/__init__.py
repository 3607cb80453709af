"""Streaming jobs that update tables as files arrive.

Rows can arrive weeks late and duplicates can arrive at any time. Both must still be handled, so
no watermark could safely evict state. The jobs therefore keep state in date-partitioned tables
instead of Spark's state store, and each micro-batch reads only the dates it affects.
"""
