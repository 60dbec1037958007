"""Preparing text corpora for language-model training.

Each module holds one operator with its general interface and the job that
applies it to the corpus tables (``documents``, ``labels``, ``embeddings``, ``benchmark``):

    quality      scores from text statistics (random Fourier features, ridge, isotonic calibration)
    exact_dedup  equal texts, with the most frequent digests settled map-side
    simhash      near copies by SimHash fingerprints within a bit distance
    mixing       sources mixed to target weights by Pareto order sampling
    packing      documents packed into training sequences of balanced cost
    sharding     contiguous shards of near-equal bytes
    neighbours   nearest vectors by multi-index hashing of binary codes
    lm_scoring   cross-entropy difference of two n-gram models
    toxicity     classifier chain over toxicity categories
    licenses     known licence texts and notices by canonical digest
    contamination  benchmark passages by a positional inverted index
    whitening    embeddings on exactly computed principal components of unit variance
    resampling   documents drawn towards a target distribution, ranked by a radix sort (radix)

``doc_id`` names a document.  Operators read only the columns they name, so
further columns never clash with their own.
"""
