"""Aggregate expressions shared by several reports."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(*columns: Column | str) -> Column:
    """Sum the columns over a group, treating nulls as 0. An empty group sums to 0."""
    return reduce(add, (F.coalesce(F.sum(column), F.lit(0)) for column in columns))


def count_failed_statements() -> Column:
    """Count statements with a non-null status other than SUCCESS."""
    return F.count_if(F.col("execution_status") != "SUCCESS")
