"""Text corpus preprocessing for language-model training: filtering, deduplication, tokenisation and packing.

Operators take a DataFrame with ``doc_id`` and ``text`` and read no other columns unless configured to, so extra columns
may have any name. Null text is treated as an empty string, text is never truncated on read, and empty input produces
an empty result. Each operator documents how it handles null and duplicate IDs.
"""
