"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. Its operators share these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Operators that compare documents are keyed by id. They deduplicate rows by id, keeping the row
  with the greatest text, and drop rows with a null id. The others (language, licenses, sharding,
  packing) process every row regardless of its id.
- Columns that an operator does not reference are ignored. If it returns its input rows, an output
  column overwrites any input column of the same name.
- Empty input produces an empty result with the usual schema.
"""
