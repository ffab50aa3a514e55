"""Text corpus preparation for language model training: filter, deduplicate, scan, mix, shard and pack.

Operators take a DataFrame of documents, with an integer `doc_id` and a string `text`. `queries` applies each of
them to a stored corpus. This package uses the library's shared helpers, but nothing else in the library depends on it.

    operator               supporting modules and data
    quality                label_model
    toxicity               mentions, lexicon
    secret_scan            forest, starter_findings
    licences               suffix_automaton, licences.toml
    near_duplicates        minhash
    repeats                anchors, suffix_sort, spill
    embedding_duplicates   lattice
    mixing
    sharding
    packing                differencing, tokens

Operators share `frames` for DataFrame transformations, and `texts` and `arrays` for processing within a task.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
