"""Preparing text for language-model training: scoring, filtering, deduplication, tokens, shards and packing.

Operators take DataFrames or columns and know nothing about file layouts;
``queries`` applies them to whole tables of a folder.
"""
