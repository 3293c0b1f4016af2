"""Word counts, consumer offsets and publishing for partitioned message logs, on Apache Spark.

The package is layered, with each layer building on the previous ones:

* ``functions``: column expressions.
* ``operators``: DataFrame transformations.
* ``sources``: logs, offset stores and result tables.
* ``jobs`` and ``streaming``: batch and streaming jobs that read, transform and write.
* ``plans``: predefined queries over a directory of tables.
"""

__version__ = "0.1.0"
