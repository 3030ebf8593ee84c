"""tessera: Spark-native text-corpus and market-basket analytics.

The package is a set of ``DataFrame -> DataFrame`` operators plus end-to-end
jobs built from them:

* ``tessera.sources``   readers for text lines, whole files, basket lines and
  rating logs (with validation and quarantine), and text sinks.
* ``tessera.functions`` column expressions: tokenizers, hashing, vector math.
* ``tessera.operators`` table-level operators: basket mining (Apriori,
  FP-Growth, rule scoring), lexicon segmentation, TF-IDF, embeddings,
  recommendations and approximate statistics.
* ``tessera.plans``     jobs that read a folder of Parquet tables and run a
  whole flow, writing side outputs where the flow asks for them.
* ``tessera.streaming`` Structured Streaming jobs with restartable state.
"""

__version__ = "0.1.0"
