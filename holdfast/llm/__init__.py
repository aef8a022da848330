"""Text preprocessing for language-model training: filtering, deduplication, scanning, search, tokenizing and packing.

A document is a row with a ``doc_id`` and a ``text``. A word is a run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. Nothing else in the library depends on this package.
"""
