"""Operators that prepare text corpora for training: deduplication, packing, token counts,
licence scans, source mixing, language-model and quality scores.

Each operator takes and returns DataFrames; ``queries`` applies them to a folder of tables.
"""
