"""Corpus preprocessing for language model training. Nothing else in mailscope depends on it.

* Filtering: ``quality_rules``, ``quality_classifier``, ``language_model`` and ``unigrams``.
* Deduplication: ``similarity_join`` for documents, ``repeats`` for passages.
* Safety: ``decontamination`` and ``personal_data``.
* Tokenization: ``token_counts``, ``token_files`` and ``pieces``.
* ``queries`` runs each of them over a directory of Parquet tables.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless noted:

* null text is treated as empty, and long text is never truncated;
* rows with a null or duplicate ``doc_id`` are processed like any other row;
* extra columns have no effect, regardless of their names;
* empty input produces an empty result with the usual schema.
"""
