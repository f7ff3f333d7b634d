"""DataFrame-to-DataFrame transformations, independent of where their input is stored.

Most are lazy and only build a query plan. Those that detect hot keys, rank in slices, screen loans or fit models
trigger Spark jobs when called, and may keep intermediate tables in ``spark.checkpoint.dir`` until the application ends.
"""
