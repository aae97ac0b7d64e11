"""Ready-to-run jobs over a directory of captured input tables (see ``sources.inputs``).

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also accept
``output_dir``, which defaults to a temporary directory under ``spark.checkpoint.dir``.
"""
