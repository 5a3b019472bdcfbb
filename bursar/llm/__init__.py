"""Operators that prepare text corpora for training language models, each a Spark job over whole tables."""
