"""Text corpus preparation for language-model training: archives, filters, deduplication and packing.

All operators follow these conventions:

- They select only the columns they need, so extra input columns never cause name collisions.
- Rows with a null id are dropped, since no result could reference them.
- Rows are deduplicated by id. If duplicates differ, the row with the greatest value is kept.
- Null text is treated as an empty string, and empty input produces empty output.
- Results do not depend on the order or the partitioning of the input.
"""
