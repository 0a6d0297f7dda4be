"""Genre lists of the title catalog, edited row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.arrays import appended, reversed_strings, total_length, without
from quarry.session import read_table


def edited_genres(titles: DataFrame, left_out: str = "Drama", added: str = "Unrated") -> DataFrame:
    """(item_id, without_drama, extended, reversed_names, total_length) for every row of the catalog."""
    genres = F.col("genres")
    return titles.select(
        "item_id", without(genres, left_out).alias("without_drama"), appended(genres, added).alias("extended"),
        reversed_strings(genres).alias("reversed_names"), total_length(genres).alias("total_length"),
    )


def genre_list_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's genres without drama, with a mark for missing ratings, and with reversed names."""
    return edited_genres(read_table(spark, data_dir, "titles"))


GENRE_LIST_EDITS_SQL = """
SELECT item_id, list_filter(genres, lambda g: g IS NULL OR g <> 'Drama') AS without_drama,
       CASE WHEN genres IS NOT NULL THEN list_append(genres, 'Unrated') END AS extended,
       list_transform(genres, lambda g: reverse(g)) AS reversed_names,
       CASE WHEN genres IS NOT NULL
            THEN CAST(coalesce(list_sum(list_transform(genres, lambda g: coalesce(length(g), 0))), 0) AS INTEGER) END AS total_length
FROM titles
"""
