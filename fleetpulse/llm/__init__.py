"""Operations that prepare text corpora for language-model training.

Every operator takes and returns DataFrames with the columns of a ``documents``
table (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``; more are
allowed). :mod:`fleetpulse.llm.queries` holds the jobs that read such a table
from a folder.
"""
