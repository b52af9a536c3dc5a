"""Preparing training data for language models: one module per operator.

* ``exact_dedup``  -- one row per distinct text
* ``near_dedup``   -- groups of texts that share most of their word pairs
* ``mixing``       -- how much each source gives to a mix with target weights
* ``packing``      -- documents packed into fixed-length token sequences
* ``fingerprints`` -- hash trees that test equality and locate edits
* ``templates``    -- main text of web pages, by the template their host shares
* ``sharding``     -- shards of near-equal size
* ``toxicity``     -- a trained toxicity score
* ``quality``      -- a trained quality score that weighs every passage
* ``quotes``       -- conversations rebuilt from messages that quote each other
* ``revisits``     -- archived "not modified" records completed from earlier ones
* ``prefix_trie``  -- what conversations share, from their first turns on
* ``whitening``    -- embeddings in uncorrelated components of variance one

``plans`` holds the jobs over a folder of tables.
"""
