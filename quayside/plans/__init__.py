"""End-to-end jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Each module registers its jobs in ``JOBS`` so that the CLI can discover them.

Jobs that write also take ``out_dir``. Rerunning with the same directory resumes the job or is a no-op;
if it is omitted, a new directory under ``spark.checkpoint.dir`` is used. Jobs that load deliveries require
the specified destination to exist; see ``loads.create_destination``. Each module has a ``_sql``
counterpart with reference queries in plain DuckDB SQL, which the tests compare the results against.
"""
