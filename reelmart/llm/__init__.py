"""Prepare a text corpus for language model training: filtering, deduplication, mixing and packing.

Each operator takes a DataFrame with ``text`` and, where required, ``doc_id``, ``source`` and ``lang``.
Unless its docstring says otherwise:

- all input rows and columns are preserved, including duplicate rows, and empty input produces empty output;
- null text is treated as an empty string, and text is always processed in full, without truncation;
- added columns overwrite input columns with the same name.

``jobs`` applies each operator to a stored corpus.
"""
