"""Tables updated incrementally by Structured Streaming as files arrive.

These streams use no watermarks, because corrections can arrive years late and none may be dropped.
State is therefore kept on disk, in RocksDB or in stored tables, and each micro-batch writes only
the rows it changes.
"""
