"""Load logic, implemented as DataFrame transformations.

Each load returns the updated table, with an extra column recording the change applied to each row.

Data may be heavily skewed on any key, name, phone, master or source. Three conventions prevent a
hot key from overloading a single task:

* Rows are pre-aggregated before a shuffle wherever possible.
* Joins with possible duplicate keys on the left use ``relational.lookup_join``, so Spark can split skewed partitions.
* Windows over a key's history use ``windows.apply_with_skew_handling``, which splits hot keys into time ranges.
"""
