"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator; ``queries`` applies them to the tables of a folder.
"""
