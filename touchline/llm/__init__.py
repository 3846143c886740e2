"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general ``DataFrame -> DataFrame`` interface;
``jobs`` applies them to the tables of a folder. Texts are processed whole, inside Spark
tasks, in slices of bounded size (``words``).
"""
