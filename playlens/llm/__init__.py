"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns DataFrames keyed by a document id.  Unless its
docstring says otherwise: a null text counts as empty, every row of the input has exactly one
row in the output (repeated ids included), an empty table gives an empty result, and columns
other than the named id and text columns are ignored, whatever their names.
"""
