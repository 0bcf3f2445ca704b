"""Preparation of text corpora for training language models.

Every operator takes a DataFrame and returns one; ``queries`` holds thin jobs
over a folder of tables, and ``corpus_pipeline.py`` at the repository's top
chains five operators into one cleaning job.
"""
