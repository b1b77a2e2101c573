"""Text preprocessing for language-model training: filtering, deduplication, search and packing.

Nothing else in the library depends on this subpackage. Its operators read only the ``doc_id`` and
``text`` columns of their input DataFrames, so additional columns may have any name.

``jobs`` applies each operator to a data folder. Operators and their dependencies:

    near_duplicates     superminhash, prefix_filter, tiles, components
    jaccard_join        pigeonhole, prefix_filter, tiles, components
    repeated_passages   induced_sort, spill
    decontamination     edit_search, cgk, edit_distance, key_filter
    quality             ordinal
    personal_data       skip_chain, token_features, lexicon, seed_mentions
    token_counts        bpe
    packing             bpe
    alignment           vocabularies, bpe
    language_id, backoff_lm, fill_in_middle, top_k

Shared utilities: ``arrays`` and ``texts`` for ragged NumPy arrays, ``tables`` for joins and
sampling, ``blocks``, ``parcels`` and ``key_counts`` for counting high-cardinality keys, ``jaccard``
for the set similarity criterion, and ``model_files`` and ``stages`` for persisting run artifacts.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
