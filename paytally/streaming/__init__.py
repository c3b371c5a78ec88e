"""Structured Streaming jobs that keep tables up to date as orders and changes arrive.

Orders can arrive months late and must still be counted, so no job uses a watermark. State that
would otherwise grow unbounded is stored in partitioned tables, and each micro-batch reads only the
affected partitions.

Every job stores its tables and its checkpoint under one path. ``follow`` returns a stream writer
for the caller to start, and ``read`` returns the current result.
"""
