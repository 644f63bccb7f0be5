"""Streaming jobs that incrementally update stored tables from order lines and scores.

Each job stores its table and checkpoint under ``output`` and resumes from that checkpoint when
restarted with the same folder. Rows and their duplicates can arrive arbitrarily late and no data may
be lost, so watermarks are not used. State grows with the data and is stored in RocksDB rather than on the heap.
"""
