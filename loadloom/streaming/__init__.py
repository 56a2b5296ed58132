"""Tables that are updated incrementally from streaming input.

Rows can arrive months late and duplicates can arrive at any time, so no watermark could close a
window, and Spark's state store would have to retain the full history. The streams therefore keep
their state in stored tables partitioned by month and area bucket, and each batch reads and writes
only the affected partitions.
"""
