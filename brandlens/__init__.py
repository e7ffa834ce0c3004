"""brandlens: brand-sentiment analytics on Spark.

Posts that mention companies arrive on a topic.  The library decodes them,
sets malformed records aside, scores and labels sentiment with lexicon-driven
column expressions, keeps a time-partitioned history, raises alerts per
company under a cooldown, and builds hourly sentiment reports addressed to
registered customers.  Every step is a ``DataFrame -> DataFrame`` function,
so batch jobs and Structured Streaming queries share the same logic.

Packages:

* ``sources``   - readers for topic dumps, spreadsheets, the store and the registry
* ``functions`` - column expressions (decoding, tokens, labels, time formats)
* ``operators`` - the data work: decoding, scoring, cooldown, store, reports, ...
* ``sinks``     - writers for topics, the sentiment history, outboxes, dead letters
* ``streaming`` - Structured Streaming pipelines built from the same operators
* ``plans``     - named jobs over a folder of tables, one per supported query
"""

__version__ = "0.1.0"
