"""Preparation of language-model training data: near-duplicate and repeated
text removal, quality and licence rules, language ID, web archives, benchmark
decontamination, secret scans, chat formatting and packing.

Each module holds one operator over DataFrames; :mod:`fleetcast.llm.queries`
applies them to the document, page and conversation tables.
"""
