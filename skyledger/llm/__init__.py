"""Prepare text corpora for training language models: extract, identify, filter, deduplicate, mix and shard.

Operators take a DataFrame with the columns listed in their docstring, usually ``doc_id`` and ``text``. Unless
documented otherwise, they all handle edge cases the same way:

* Every input row is returned with its other columns unchanged. Empty input produces empty output.
* An output column overwrites an input column of the same name. No other column names are reserved.
* ``doc_id`` is an integer that may be null or non-unique. Rows are identified by id and text together, and
  duplicate rows count as separate documents.
* Null text is treated as an empty string, and texts are processed in full regardless of length.
"""

from skyledger.session import register_pickle_by_value

register_pickle_by_value(__name__)
