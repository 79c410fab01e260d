"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, all operators follow these conventions:

* Input is a DataFrame with an integer ``doc_id`` and a ``text`` column. Other columns may have any
  name: reporting operators ignore them, and filtering or masking operators pass them through.
* Null text is treated as empty. Each text is processed in full by one task, regardless of length.
* Empty input produces an empty result with the usual schema.
"""
