"""Text corpus preprocessing for language model training: filtering, deduplication, redaction, packing and sharding.

Documents are DataFrames with `doc_id` and `text` columns. Unless an operator documents otherwise:

- null text is treated as empty, and null or duplicate `doc_id` values get no special handling;
- each input row produces one output row, so duplicates are preserved and empty input produces empty output;
- other columns pass through unchanged, unless an output column of the same name overwrites them.

Nothing else in the library depends on this package.
"""
