"""Operators that prepare text corpora for training language models.

The rest of the library does not depend on this package.

All document operators follow the same conventions. A document is a row with a ``doc_id`` and a
``text``. Rows with a null id are dropped, and the rest are deduplicated by id (see
``corpus.deduplicate_by_id``). Null text is treated as empty. Texts are always processed whole, so
task memory scales with the longest text. Empty input produces empty output. Other columns never
affect the result, regardless of name; operators that return documents pass them through unchanged.
"""
