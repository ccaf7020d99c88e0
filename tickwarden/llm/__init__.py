"""Text corpus preparation for language model training: filtering, deduplication, redaction, tokenization and packing.

Document operators read only `doc_id` and `text`, so extra columns never cause name collisions.
Null text is treated as an empty string, and empty input produces an empty result.
"""
