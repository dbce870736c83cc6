"""Prepare a text corpus for language-model training: extraction, filtering, deduplication and packing.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators select only the columns they
need, so extra columns never collide with internal ones. Nothing else in the library depends on this package.
"""
