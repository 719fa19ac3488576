"""Jobs that bind the operators to the tables of a data folder.

Each job is a function ``job(spark, folder) -> DataFrame``. Jobs that store results
write them below the session's checkpoint directory (``spark.checkpoint.dir``), a
folder the whole cluster shares.
"""
