"""Operators that prepare a corpus for training language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column; other columns may have any name.

=================== =====================================================================
``language``        Language identification using rank-order profiles.
``simhash``         Near-duplicate detection using SimHash and pivot distance tables.
``suffix_dedup``    Passage deduplication using a distributed suffix sort.
``decontamination`` Benchmark contamination detection using winnowing.
``secret_scan``     Credential detection using patterns and sliding-window entropy.
``toxicity``        Toxicity scoring using a factorization machine over hashed terms.
``packing``         Fixed-length token sequence packing with balanced attention cost.
``sharding``        Stable placement in a weighted tree of regions, racks and shards.
``neighbours``      Nearest-neighbour search using beam search over pruned graphs.
``warc``            Spark data source for web archives.
``queries``         Jobs that apply each operator to its input table.
=================== =====================================================================
"""
