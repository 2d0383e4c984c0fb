"""Operators that prepare text, conversations and embeddings for training a language model.

Nothing else in the library depends on this package. Its operators share three conventions:

- Documents have an integer ``doc_id`` and a ``text``. Null text is treated as empty.
- Row-level operators return every row, including duplicates and rows with a null id.
  Cross-document operators first apply ``documents.deduplicate_by_id``.
- Extra columns may have any name. When they are passed through, an output column overwrites any
  input column with the same name.
"""
