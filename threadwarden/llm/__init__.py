"""Prepare training corpora for language models: filter, deduplicate, score, mix and encode.

Nothing else in the library depends on this subpackage.
"""
