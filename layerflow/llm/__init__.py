"""Preparation of text corpora for training language models.

Every operator takes and returns DataFrames and can be used on its own;
``layerflow.llm.queries`` applies each of them to the shared tables.
"""
