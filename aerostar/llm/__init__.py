"""Preparing text, pages and vectors for training language models.

Every operator takes a DataFrame and returns one; ``queries`` applies them to
the stored tables with their production parameters.
"""
