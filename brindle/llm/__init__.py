"""Preparation of text corpora for language-model training: de-duplication,
quality scoring, secret scans, decontamination, search, counting and packing.

Every job is a function of ``(spark, data_dir)`` over the tables
``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, ...) and
``benchmark`` (item_id, text); the operators below them take any DataFrame.
"""
