"""Preparing text corpora for language-model training.

Operators on a table of documents (or vectors): byte-pair encoding, language
identification, source mixing, sharding, nearest neighbours, quality rules, quality
and toxicity classifiers, surrogates for personal data and near-duplicate grouping.
``queries`` applies each of them to whole tables.
"""
