"""Text preparation for language model training: extraction, quality, deduplication, mixing, packing and sharding.

Operators take a DataFrame with the columns listed in their docstring, usually a bigint ``doc_id`` and a string
``text``. Extra columns never cause name collisions. The rest of the library does not depend on this package.
"""
