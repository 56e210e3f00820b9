"""Text corpus preparation for language model training: filtering, deduplication, scoring and mixing.

Documents are rows with `doc_id` and `text` columns. Unless documented otherwise, an operator returns every input row
with its output columns added, overwriting any input column of the same name. Empty input produces an empty result.
Nothing else in the library depends on this package.
"""
