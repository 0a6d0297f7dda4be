"""Reports over the members table: friends by age, SQL age ranges, projections,
city and sex filters, and counts by age, city and sex.

Cities, names and sex are matched exactly as stored: case, accents and
surrounding spaces are significant; a null never equals a parameter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import count_by_key, integer_mean_by_key, sql_over_view
from quarry.session import read_table

DEFAULT_CITY = "Niterói Alto"


def mean_friends_by_age(members: DataFrame) -> DataFrame:
    """(age, mean_friends): truncated integer mean of num_friends per age."""
    usable = members.where(F.col("age").isNotNull() & F.col("num_friends").isNotNull())
    return integer_mean_by_key(usable, "age", "num_friends", name="mean_friends").orderBy("age")


def age_range_sql(members: DataFrame, low: int = 13, high: int = 19, view: str = "members") -> DataFrame:
    """Members with ``low <= age <= high`` through a parameterized SQL query over a view."""
    return sql_over_view(
        members, view, f"SELECT * FROM {view} WHERE age >= :low AND age <= :high", {"low": low, "high": high}
    )


def younger_than(members: DataFrame, bound: int = 21) -> DataFrame:
    """Members strictly younger than ``bound`` (null ages excluded)."""
    return members.where(F.col("age") < F.lit(bound))


def in_city(members: DataFrame, city: str = DEFAULT_CITY, sex: str | None = None,
            cols: Sequence[str] = ("member_id", "sex")) -> DataFrame:
    """Members whose city (and, if given, sex) equals the parameter exactly."""
    cond = F.col("city") == F.lit(city)
    if sex is not None:
        cond = cond & (F.col("sex") == F.lit(sex))
    return members.where(cond).select(*cols)


# ---- jobs over a data folder ------------------------------------------------

def friends_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean friend count per age."""
    return mean_friends_by_age(read_table(spark, data_dir, "members"))


def teenagers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members aged 13 to 19, selected in SQL over a view."""
    return age_range_sql(read_table(spark, data_dir, "members"))


def member_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member names only."""
    return read_table(spark, data_dir, "members").select("name")


def members_under_21(spark: SparkSession, data_dir: str, bound: int = 21) -> DataFrame:
    """Members strictly younger than ``bound``."""
    return younger_than(read_table(spark, data_dir, "members"), bound)


def members_count_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per age (null age is a group)."""
    return count_by_key(read_table(spark, data_dir, "members"), "age")


def members_age_plus_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member with age plus ten."""
    m = read_table(spark, data_dir, "members")
    return m.select("member_id", "name", (F.col("age") + 10).alias("age_plus_ten"))


def city_members(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Members of one city."""
    return in_city(read_table(spark, data_dir, "members"), city)


def city_member_ids(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Member ids of one city."""
    return in_city(read_table(spark, data_dir, "members"), city, cols=["member_id"])


def city_member_rows(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Every column of the members of one city."""
    members = read_table(spark, data_dir, "members")
    return in_city(members, city, cols=members.columns)


def city_members_by_sex(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY, sex: str = "F") -> DataFrame:
    """Members of one city and one sex."""
    return in_city(read_table(spark, data_dir, "members"), city, sex)


def members_count_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per city text."""
    return count_by_key(read_table(spark, data_dir, "members"), "city")


def members_count_by_city_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per (city, sex)."""
    return count_by_key(read_table(spark, data_dir, "members"), ["city", "sex"])


# ---- expected answers as DuckDB SQL over the tables as views ---------------

FRIENDS_BY_AGE_SQL = """
SELECT age, CAST(sum(num_friends) // count(*) AS BIGINT) AS mean_friends FROM members
WHERE age IS NOT NULL AND num_friends IS NOT NULL GROUP BY age ORDER BY age
"""
TEENAGERS_SQL = "SELECT * FROM members WHERE age BETWEEN 13 AND 19"
MEMBER_NAMES_SQL = "SELECT name FROM members"
MEMBERS_UNDER_21_SQL = "SELECT * FROM members WHERE age < 21"
MEMBERS_COUNT_BY_AGE_SQL = "SELECT age, count(*) AS n FROM members GROUP BY age"
MEMBERS_AGE_PLUS_TEN_SQL = "SELECT member_id, name, CAST(age + 10 AS INTEGER) AS age_plus_ten FROM members"
CITY_MEMBERS_SQL = "SELECT member_id, sex FROM members WHERE city = 'Niterói Alto'"
CITY_MEMBER_IDS_SQL = "SELECT member_id FROM members WHERE city = 'Niterói Alto'"
CITY_MEMBER_ROWS_SQL = "SELECT * FROM members WHERE city = 'Niterói Alto'"
CITY_MEMBERS_BY_SEX_SQL = "SELECT member_id, sex FROM members WHERE city = 'Niterói Alto' AND sex = 'F'"
MEMBERS_COUNT_BY_CITY_SQL = "SELECT city, count(*) AS n FROM members GROUP BY city"
MEMBERS_COUNT_BY_CITY_SEX_SQL = "SELECT city, sex, count(*) AS n FROM members GROUP BY city, sex"
