"""Prepare a text corpus for training language models: extract, filter, deduplicate, score, mix and tokenise.

The subpackage uses the library's general helpers; nothing else in the library depends on it.
"""
