"""shelfwise: decide which shoppers see a new product category, on Spark.

The library decodes profile and purchase-history messages, pairs them per
shopper with a newest-wins/consume-on-match rule, assembles feature maps,
scores them with stored tree ensembles and publishes 0/1 decisions, in batch
(``plans``) and on Structured Streaming (``streaming``).  It also trains and
evaluates the tree models and analyses the A/B experiments that measure them.

Every job is a ``DataFrame -> DataFrame`` composition of Spark operators; the
packages are:

* ``sources``   – readers for the message archives, training tables, model
  tables and experiment logs, with fixed schemas and column pruning.
* ``functions`` – column expressions: strict JSON decoding, message encoding,
  label coercion, feature-map assembly and normal quantiles.
* ``operators`` – reusable relational building blocks: the pairing rule,
  the tree scorer, model-table checks, scaling, folds, reports, experiments.
* ``plans``     – end-to-end batch jobs built from the operators.
* ``streaming`` – the live variants of the jobs on Structured Streaming.
"""

__all__ = ["session"]
