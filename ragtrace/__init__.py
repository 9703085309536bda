"""ragtrace: Spark analytics for the evaluation logs of an LLM chat application with retrieval.

Staged turns (one nested row per conversation turn, with its evaluation elements and
retrieved passages) are flattened into three fact tables and three daily marts, kept up
to date incrementally, and analysed with plain DataFrame functions.

Sub-packages:

* ``functions`` - column expressions (cost, dates, percentages, text normalisation)
* ``sources`` - staging schema, table readers and writers, JSONL landing files
* ``operators`` - facts, marts, quantiles, incremental maintenance and analyses
* ``plans`` - runnable jobs that read a data folder and return a DataFrame
* ``streaming`` - Structured Streaming ingest and monitors
"""

__version__ = "0.1.0"
