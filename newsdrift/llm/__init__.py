"""Corpus preparation for language model training: filtering, deduplication, search, packing and sharding.

The rest of the library does not depend on this subpackage.
"""
