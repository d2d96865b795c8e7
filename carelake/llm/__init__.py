"""Preparation of text corpora for language-model training.

Each module holds one operator: a function from a DataFrame of documents to a
DataFrame. Columns beyond those an operator names are ignored or carried along
unchanged, whatever their names. A NULL text counts as the empty text.
"""
