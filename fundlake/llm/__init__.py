"""Operators that prepare a text corpus for training language models.

They archive, score, filter, deduplicate, search, tokenise and pack documents. The rest of the
library does not depend on this package.
"""
