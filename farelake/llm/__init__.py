"""Prepare text for training language models: filter, deduplicate, redact, tokenize, pack and write it.

The operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and share these rules:

- Every row is a document. Identical rows are treated as duplicate documents; ids may be non-unique or null.
- Null text is treated as empty, and there is no limit on text length.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.

Nothing else in farelake imports this package.
"""
