"""Operators that turn a raw text corpus into training data for language models.

Every operator takes a DataFrame with an integer `doc_id` and a string `text`. Unless its
docstring says otherwise, it handles edge cases as follows:

- Extra columns are ignored, regardless of their names. Filters pass them through unchanged.
- Null text is treated as an empty string, and long texts are never truncated.
- A null id stays null and sorts after all other ids.
- Rows with the same id and text count as one document, and each gets that document's result.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
