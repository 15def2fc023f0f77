"""The course-completion recipe: preparation, model, reports and rate jobs.

Functions named ``*_table`` / ``*_job`` take ``(spark, data_dir)``, where
``data_dir`` is a folder holding the Parquet tables ``enrollments``,
``activity_log`` and ``courses``; they return a lazy DataFrame (jobs also write
their outputs below the session's shared folder).
"""
