"""Job entry points, each taking a Spark session and a directory of input tables.

Jobs that write results also accept ``output``, which defaults to a new directory under
``spark.checkpoint.dir``. Queries expressible in plain SQL have a reference implementation in
``sql/<query>.sql``.
"""
