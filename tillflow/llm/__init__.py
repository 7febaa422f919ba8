"""Preparing a text corpus for training: scans, filters, deduplication, sharding, tokens.

Every operator takes a DataFrame with at least ``doc_id`` and ``text`` (or
``vec_id``, ``embedding`` and ``label``) and reads only those columns, so
further columns may have any name. Each module also holds the job that applies
its operator to a folder of tables.
"""
