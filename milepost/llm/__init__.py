"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Nothing else in Milepost depends on this subpackage. Its operators take and return DataFrames. Operators that add
columns overwrite any input column with the same name as an output column and preserve all others, regardless of name.
"""
