"""Operators that prepare training text for language models. Nothing else in the library depends on them.

Text operators take a table of documents with a string column ``text`` and, where documents are compared, an integer
column ``doc_id``. Other columns may have any name. One that is named like a result column is replaced by it.
"""
