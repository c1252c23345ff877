"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Its operators share these conventions:

- Null text is treated as an empty string, and empty input produces empty output.
- Every input row gets a result, including duplicate rows and rows with a null id. When the
  smallest id is selected, null ids sort last.
- Other columns are passed through, unless an output column of the same name overwrites them.
  Operators that return only their own columns document this.
"""
