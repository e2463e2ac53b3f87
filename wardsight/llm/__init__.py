"""Text preprocessing for language model training: extraction, filtering, deduplication, scoring and packing.

Operators take DataFrames with ``doc_id`` and ``text`` columns unless documented otherwise. The rest of wardsight
doesn't depend on this package.
"""
