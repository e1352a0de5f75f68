"""Macro-finance time-series analytics on Spark.

The package turns landed provider replies (FX rates, gold prices, share
indices, annual inflation and deposit rates) into keyed warehouse tables,
builds analytical marts from them and serves parameterised queries and
data-quality checks over the results. Everything is expressed with the
DataFrame API so that Catalyst plans each job as a whole.

Sub-packages:

* ``sources``   - declared table schemas, readers and reply parsers
* ``functions`` - small column-expression helpers
* ``operators`` - reusable DataFrame operators (windows, as-of join, spines,
                  aggregations, keyed merge, checks)
* ``plans``     - marts, serving queries, quality report, load jobs
* ``streaming`` - Structured Streaming upserts of landed replies
"""

__version__ = "0.1.0"
