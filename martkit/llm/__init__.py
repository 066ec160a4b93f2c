"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own parameters and a job function of
``(spark, source_dir)`` that runs it over the whole ``documents`` or ``pages`` table.
"""
