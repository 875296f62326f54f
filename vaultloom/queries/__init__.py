"""Every job as a function of a session and a folder of Parquet tables.

A query never changes its folder. One that writes tables does so in a new warehouse in scratch space
and returns what it reads back, which makes it a safe trial run of the job on real data.

Beside each module, ``<module>_sql`` states the same results in plain DuckDB SQL, written for
clarity and not for speed. The tests hold the jobs to those statements.
"""
