"""wellspring: survey data preparation, feature engineering and status
classification expressed as Spark DataFrame jobs.

Sub-packages:

* ``sources``    - declared schemas, readers, sinks and stage checkpoints.
* ``functions``  - column expressions and distributed statistics helpers.
* ``operators``  - profiling, association statistics, cleaning, encoders,
  numeric transforms, sampling, neighbour search, trees and models.
* ``plans``      - end-to-end jobs over the survey tables, one function per
  named query, each taking ``(spark, table_dir)``.
* ``streaming``  - Structured Streaming scoring of arriving survey records.
"""

__version__ = "0.1.0"
