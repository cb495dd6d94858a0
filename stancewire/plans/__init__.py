"""Named jobs. Each is a function of ``(spark, root)`` where ``root`` is the folder holding
the landed tables, returning a DataFrame (nothing is collected)."""
