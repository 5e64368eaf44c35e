"""Training-data operators: formatting, deduplication, filtering, mixing and tokenising text.

Each module holds one operator with a general interface; ``queries`` applies them to the tables of
a folder.  Tables are read through Spark only, work is spread by Spark's partitions and shuffles,
and intermediate tables go to the session's shared work folder (see ``storage``).
"""
