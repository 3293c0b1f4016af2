"""Text corpus preparation for language model training: filtering, deduplication, tokenization and packing.

Documents are rows with a long ``doc_id`` and a ``text`` column. The operators are:

* ``quality``: line-level filters, followed by document-level filters on the remaining text.
* ``line_dedup``: removal of boilerplate lines shared by many sites.
* ``jaccard_join``: near-duplicate document clustering by exact Jaccard similarity.
* ``paragraph_dedup``: removal of near-duplicate paragraphs and copied passages.
* ``suffix_dedup``: exact substring deduplication of long repeated byte sequences.
* ``embedding_dedup``: near-duplicate clustering of embeddings by cosine similarity.
* ``toxicity``: a classifier trained on positive and unlabelled examples.
* ``secret_scan``: credential detection across all file versions, scanning each distinct blob once.
* ``bpe`` and ``packing``: tokenization, and packing of token ids into training sequences.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with tasks and executors need only its dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
