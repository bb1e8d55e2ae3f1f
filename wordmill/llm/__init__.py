"""Operators for preparing text collections as language-model training data.

Every operator takes and returns DataFrames; the modules stand alone and can be imported
one by one. ``corpus_pipeline.py`` at the top of the repository chains some of them.
"""
