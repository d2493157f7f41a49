"""Corpus operators: sharding, token files, similarity joins, licence scans, quality rules,
line de-duplication, mixing, surrogates for personal data, byte-level BPE and vector search.

Each module holds one operator with a general interface; ``carryover.llm.jobs`` applies them to
whole tables with production parameters.
"""
