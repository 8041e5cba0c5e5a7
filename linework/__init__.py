"""Batch and streaming analytics over line-oriented text and versioned cell tables, on Spark.

Layers:

* ``linework.functions`` -- column expressions: tokens, identifiers, strict integers, file names.
* ``linework.sources`` -- readers and writers: text directories, line tables, cell tables.
* ``linework.operators`` -- DataFrame-to-DataFrame operators: parsers, counts, averages,
  de-duplication, inverted indexes, global ranks and secondary sorts, sketches.
* ``linework.plans`` -- end-to-end jobs over a folder of line and cell tables.
* ``linework.streaming`` -- the incremental versions of the jobs, with checkpoints.
"""

__version__ = "0.1.0"
