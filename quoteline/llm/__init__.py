"""Preparing text corpora for language-model training.

Each module holds one operator (a function of DataFrames and parameters) and the
report that applies it to a folder of tables. Nothing outside this package
imports it. Python code of an operator runs inside Spark tasks, so executors
need the package on their path.
"""
