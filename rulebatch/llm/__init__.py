"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id`` and a ``text``; vectors are rows with an integer
``vec_id`` and an ``embedding``. Operators read no other columns unless documented, and other
columns may have any name. Nothing outside this package imports it.
"""
