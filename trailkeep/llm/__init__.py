"""Operators that prepare a text corpus for training language models.

    simhash       cluster near-duplicates and keep one text per cluster
    licenses      detect license notices
    neighbours    run exact nearest-neighbour search on vectors
    quality       filter low-quality texts with a bounded false rejection rate
    pii           detect and mask personal data
    language      identify the language of texts and their segments
    mixing        sample sources to match target weights
    token_store   write token ids as binary shards
    pieces        encode SentencePiece ids with byte offsets
    urls          allow or block URLs

`jobs` applies each one to a directory of tables. Nothing else in trailkeep imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so trailkeep need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
