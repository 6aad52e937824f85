"""Operators that prepare text for training language models. Nothing else in the library imports this package.

Documents are rows with an integer ``doc_id`` and a string ``text``. Every operator follows this contract:

- It returns one row per input row, with its output columns appended. An input column with the same name as an output
  column is replaced. All other columns pass through, regardless of name.
- Null text is treated as empty. Texts are always read in full, so a task needs enough memory for its longest text.
- ``doc_id`` may be null or duplicated. Rows with equal values in the columns an operator reads get the same result.
  Duplicate rows never all have to be processed by a single task, however many there are.
- Empty input produces empty output.
- Intermediate tables are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""
