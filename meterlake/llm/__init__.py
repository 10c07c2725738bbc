"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. All operators treat null text
as an empty string and return an empty result for empty input. Nothing else in meterlake depends on
this package.
"""
