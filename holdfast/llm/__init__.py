"""Text corpus preparation for language-model training: filtering, deduplication, mixing and packing.

Document operators take a table with an integer ``doc_id`` and a ``text`` column, and follow these rules:

- Null text is treated as an empty string. Texts are processed in full, regardless of length.
- A null ``source`` is treated as a regular source. A null ``doc_id`` sorts last.
- Rows with the same ``doc_id`` and ``text`` get the same result.
- Extra columns do not affect an operator. When it returns its input with added columns, an added
  column overwrites any input column of the same name.
- An empty table produces an empty result with the usual schema.
"""
