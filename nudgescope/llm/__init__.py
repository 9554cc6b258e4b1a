"""Training-data operators: formatting, filtering, deduplication, mixing and sharding of text corpora.

Each module holds one operator with its own general interface, and the job
``(spark, data_dir) -> DataFrame`` that applies it to a whole table.
"""
