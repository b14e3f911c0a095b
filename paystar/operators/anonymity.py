"""Putting cardholders into groups in which nobody stands out among fewer than k users.

Groups are split by country, then by city, then by year of birth. A part of a
group that can't be split by a column can't either, so one pass over each
column leaves groups that no column can split further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.tables import ensure_checkpoint_dir

#: Name of the part that holds all values with too few users; values themselves are marked by a leading '='.
_OTHERS = "*"


def birth_year(birth_date: str) -> Column:
    """The year that ends a birth date's text; NULL if its last four characters aren't digits."""
    return F.when(F.col(birth_date).rlike(r"[0-9]{4}\z"), F.right(F.col(birth_date), F.lit(4)).cast("int"))


def _split_by_value(rows: DataFrame, column: str, k: int) -> DataFrame:
    """Give every value with ``k`` users a group of its own.

    The other values of a group stay together; if they have too few users, they
    join the smallest of the new groups.
    """
    sizes = rows.groupBy("_group", column).agg(F.count_distinct("user_id").alias("_n"))
    large = sizes.filter(F.col("_n") >= k).groupBy("_group").agg(F.min(F.struct("_n", column)).getField(column).alias("_smallest"))
    few = sizes.filter(F.col("_n") < k).select("_group", column)
    others = rows.join(few, ["_group", column], "left_semi").groupBy("_group").agg(F.count_distinct("user_id").alias("_n_others"))
    part = (
        F.when(F.col("_n") >= k, F.col(column))
        .when(F.col("_n_others") >= k, F.lit(_OTHERS))
        .otherwise(F.coalesce("_smallest", F.lit(_OTHERS)))
    )
    parts = sizes.join(large, "_group", "left").join(others, "_group", "left").select("_group", column, part.alias("_part"))
    return rows.join(parts, ["_group", column]).withColumn("_group", F.array_append("_group", F.col("_part"))).drop("_part")


def _last_years(rows: DataFrame, k: int) -> DataFrame:
    """Per group, the last year of each run of years that has just reached ``k`` users.

    Of each year, ``k`` users are enough to know that it completes a run, so no
    group's users are ever brought together.
    """
    users = rows.filter(F.col("user_id").isNotNull()).select("_group", "_year", "user_id").distinct()
    nth = Window.partitionBy("_group", "_year").orderBy("user_id")
    counted = users.withColumn("_nth", F.row_number().over(nth)).filter(F.col("_nth") <= k)
    years = counted.groupBy("_group", "_year").agg(F.collect_list("user_id").alias("_users"))
    ordered = years.groupBy("_group").agg(F.sort_array(F.collect_list(F.struct("_year", "_users"))).alias("_years"))
    no_years, no_users = F.array().cast("array<int>"), F.array().cast("array<string>")

    def add_year(run: Column, year: Column) -> Column:
        seen = F.array_union(run["users"], year["_users"])
        full = F.size(seen) >= k
        last = F.when(full, F.array_append(run["last"], year["_year"])).otherwise(run["last"])
        return F.struct(last.alias("last"), F.when(full, no_users).otherwise(seen).alias("users"))

    runs = F.aggregate("_years", F.struct(no_years.alias("last"), no_users.alias("users")), add_year)
    return ordered.select("_group", runs["last"].alias("_last")).filter(F.size("_last") > 0)


def grouped_cardholders(cardholders: DataFrame, k: int = 10) -> DataFrame:
    """Every cardholders row with its ``_group``, an array that names the group.

    Each group has at least ``k`` different user ids, and none can be split into two
    such parts by one country, one city or a year of birth. NULL is a country or city
    of its own, unknown years count as 0, and rows without a user id belong to a group
    without counting. With fewer than ``k`` users in all there are no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ensure_checkpoint_dir(cardholders.sparkSession)
    marked = {f"_{c}": F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")) for c in ("country", "city")}
    rows = cardholders.select("user_id", "country", "city", birth_year("birth_date").alias("birth_year")).withColumns(
        {**marked, "_year": F.coalesce("birth_year", F.lit(0)), "_group": F.array().cast("array<string>")}
    )
    for column in marked:
        rows = _split_by_value(rows, column, k).checkpoint()
    # Years after the last complete run have too few users and stay with it.
    passed = F.filter(F.slice("_last", F.lit(1), F.size("_last") - 1), lambda year: year < F.col("_year"))
    return rows.join(_last_years(rows, k), "_group").withColumn("_group", F.array_append("_group", F.size(passed).cast("string"))).drop("_last")


def group_details(grouped: DataFrame) -> DataFrame:
    """Per ``_group``, what may be shown of its members: a shared country and city, and the range of known birth years."""
    def shared(c: str) -> Column:
        return F.when(F.min(f"_{c}") == F.max(f"_{c}"), F.min(c)).alias(c)

    return grouped.groupBy("_group").agg(
        shared("country"), shared("city"), F.min("birth_year").alias("birth_year_from"), F.max("birth_year").alias("birth_year_to")
    )
