"""Text preprocessing for language model training: filtering, deduplication, mixing and tokenization.

The operators take and return DataFrames. They share these conventions:

- A corpus has an integer ``doc_id`` column and a ``text`` column. A *word* is a run of characters
  other than ASCII whitespace, and a null text has no words.
- An operator that adds columns overwrites input columns of the same name and preserves all others.
- Multi-step operators run their early steps eagerly and checkpoint the results under
  ``spark.checkpoint.dir``, so that losing an executor only requires recomputing the current step.

The warehouse packages don't depend on this one.
"""
