"""Text preprocessing for language model training: filtering, deduplication, sampling, mixing, packing and search.

The operators take and return DataFrames. ``jobs`` applies each operator to its input table, and ``stages`` defines
the stages of the corpus pipeline. Nothing else in the library depends on this package.
"""
