"""qualitas: data-quality scoring of multi-table datasets on Apache Spark.

The library checks raw tables against a data dictionary, turns the checks into
pass/fail flags, and rolls flags up into uniqueness, completeness, validity and
accuracy scores per table and across a dataset that shares an entity key (for
example a patient id).  Every operation is a lazy DataFrame transformation, so
the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"

DIMENSIONS = ("Uniqueness", "Completeness", "Validity", "Accuracy")
