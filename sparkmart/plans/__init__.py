"""Named jobs over a folder of landing tables, each ``(spark, root, ...) -> DataFrame``."""
