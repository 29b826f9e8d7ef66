"""Jobs that turn a raw text corpus into training data.

Each module holds one operator over a table of documents (``doc_id``, ``text``):
filtering, deduplication, decontamination, scanning, scoring, archiving and packing.
"""
