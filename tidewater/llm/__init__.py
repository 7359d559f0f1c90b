"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents: duplicate removal, tokenising
and packing, sharding, web archives, and the scoring of language, quality and toxicity.
``queries`` applies each of them to the tables of an input folder.
"""
