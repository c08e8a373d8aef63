"""Silver and gold table definitions as DataFrame plans.

Every function takes input DataFrames and returns a lazy plan, so the same
definitions run on batch input, inside ``foreachBatch`` and (where the
operators allow it) on streams.
"""
