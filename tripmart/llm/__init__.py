"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a ``DataFrame -> DataFrame`` function:
text is partitioned, shuffled and joined by Spark, and the per-text steps run
inside tasks on Arrow batches.  :mod:`tripmart.llm.queries` applies them to the
tables of a warehouse folder.
"""
