"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface:

* ``top_k``            exact top-k search by inner product
* ``secrets``          credentials and the weak parts linked to them
* ``chat``             reply trees formatted as training conversations
* ``packing``          documents packed into fixed-length token sequences
* ``repeats``          passages that repeat across documents
* ``quality_model``    boosted trees over document statistics
* ``quality_rules``    heuristic rules and divergence from language profiles
* ``mixing``           sources mixed to target weights
* ``language_id``      language identification from character n-grams
* ``near_duplicates``  groups of documents with nearly the same shingles
* ``periodic_runs``    passages repeated again and again within a text
* ``hamming_search``   approximate nearest neighbours by binary codes
* ``conversation_repair``  conversations repaired by the cheapest edits

``queries`` applies them to the tables of a data folder.
"""
