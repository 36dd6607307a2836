"""Writers: files by hour, relational tables, key-value hashes, search indexes, topics.

Each sink states its delivery guarantee. Writers that talk to an outside
service take its address as an argument and open one connection per task
(partition), never per row.
"""
