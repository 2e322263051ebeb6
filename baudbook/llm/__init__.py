"""Operators that turn crawled pages and other text into training data for language models.

The rest of the library does not depend on this package. In addition to the base requirements,
executors need `xxhash`, plus `tokenizers` or `sentencepiece` for token counting and packing.
"""
