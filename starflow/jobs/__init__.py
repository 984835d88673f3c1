"""Built-in jobs that run on a data directory. Each is a function taking ``(spark, data_dir)``.

Jobs only wire up inputs and outputs; the logic lives in sibling packages. No job writes to the data
directory. Jobs that write output take an optional ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""
