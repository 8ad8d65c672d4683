"""Jobs and reports.  Query entry points take ``(spark, input_root)``."""
