"""Operators that turn a table of documents into training data for language models.

Documents have ``doc_id`` (bigint) and ``text`` columns. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Each row is a separate document, even if it is a duplicate or its ``doc_id`` is null.
- Other columns are ignored, regardless of name. Filters pass them through unchanged.
- Empty input produces empty output.

Nothing else in the library depends on this package.
"""

from townwire.session import pickle_module_by_value

pickle_module_by_value(__name__)
