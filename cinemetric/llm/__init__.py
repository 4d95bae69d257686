"""Operators that turn raw documents into training data for language models.

Every operator takes a table of documents (``doc_id``, ``text`` and, where it
says so, ``lang`` or ``source``) and treats each text whole. A NULL text counts
as an empty one. Words are maximal runs of characters other than ASCII white space.
"""
