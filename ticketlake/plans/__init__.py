"""Predefined jobs, grouped by subject.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that
write output also take ``data_dir``: reusing a directory resumes the previous run, and omitting it
uses a new directory under ``spark.checkpoint.dir``. If a job's result can be expressed in plain
SQL, a reference query with the same name is stored alongside it, and the tests compare the two.
"""
