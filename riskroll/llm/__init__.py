"""Preparation of text corpora for language-model training.

Each module holds one operator: cross-site line removal, subword encoding,
WARC archives, benchmark decontamination, near-duplicate detection, URL
filtering, secret scanning, sharding, toxicity scoring and quality rules.
``jobs`` applies them to the tables of a corpus folder.
"""
