"""Preparation of language-model training data as Spark jobs.

Each module holds one operator with a general interface (a DataFrame and column names in, a
DataFrame out). ``queries`` applies the operators to whole tables of a folder.
"""
