"""Ready-to-run jobs.

Every job is a function ``job(spark, data_dir, **options)`` that reads its tables from ``data_dir`` and returns a
DataFrame. Jobs never modify their inputs. Those that write output accept ``work_dir``, which defaults to a new
directory on the session's shared storage.
"""
