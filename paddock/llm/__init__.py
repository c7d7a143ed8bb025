"""Preparation of text corpora for language-model training.

Each module holds one operator over tables of documents, web pages or embedding
vectors. ``queries`` applies them to whole tables. Nothing outside this package
(apart from ``corpus_pipeline.py``, which chains some of the operators) uses it.
"""
