"""Operators that prepare a text corpus for language model training.

Each module implements one DataFrame operator, and ``queries`` applies them to stored tables.
Nothing else in the library depends on this package.

All operators follow these rules and document any other edge cases themselves:

- Documents have a ``doc_id`` and a ``text``. Texts are processed in full, regardless of length.
- A ``doc_id`` may be null or duplicated. Rows are identified by the combination of ID and text.
- Empty input produces an empty result with the usual schema.
- Extra input columns never affect the result. Operators that pass them through overwrite any
  whose names collide with an added column.
- Intermediate tables are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""
