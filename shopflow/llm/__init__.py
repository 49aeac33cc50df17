"""Operations for preparing language-model training data on Spark.

Each module holds one operation as a plain function from DataFrame to
DataFrame; ``jobs`` holds the named end-to-end jobs over a folder of tables.
Nothing else in the library imports this package.

* ``languages`` -- language identification, known words first, then n-grams.
* ``jaccard`` -- exact near-duplicate classes by shingle overlap.
* ``benchmarks`` -- training passages that leak evaluation items.
* ``mixing`` -- document rates that meet target token shares per domain.
* ``shards`` -- documents to shards down a weighted hash tree.
* ``url_rules`` -- URL verdicts from mined token combinations.
* ``vectors`` -- exact nearest vectors by tiled matrix products.
* ``repeats`` -- repeated lines removed, original offsets kept.
* ``privacy`` -- personal data and the terms that reveal it.
* ``secrets`` -- credentials and high-entropy strings.
* ``clusters`` -- exact k-means that skips most distances.
* ``archives`` -- web archives in seekable Zstandard bundles.
* ``prefixes`` -- what conversations with shared beginnings save.
"""
