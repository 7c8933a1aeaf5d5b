"""Analyses of user-defined themes, configured by a (keyword, theme) table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from threadlens.functions.columns import zero_if_null
from threadlens.functions.stance import unique_argmax_label
from threadlens.operators.annotations import with_calendar, with_theme_scores
from threadlens.operators.records import get_latest_comments


def with_theme_label(comments: DataFrame, keywords: DataFrame) -> DataFrame:
    """Add the top theme as ``label`` (neutral on a tie or no match) and its ``top_score``."""
    return with_theme_scores(comments, keywords).withColumns(
        {
            "label": unique_argmax_label("themes", "theme_scores"),
            "top_score": zero_if_null(array_max("theme_scores")),
        }
    )


def monthly_theme_share(comments: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return each theme's count and share of deduplicated comments, per month with comments."""
    scored = get_latest_comments(with_calendar(with_theme_scores(comments, keywords)))
    # Also count every comment under a null sentinel theme to get the monthly total.
    themes = array_append("themes", lit(None).cast("string"))
    entries = arrays_zip(themes, array_append("theme_scores", 1))
    mentions = collect_list(when(col("theme").isNotNull(), struct("theme", "count")))
    return (
        scored.dropna(subset="year")
        .select("year", "month", inline(entries).alias("theme", "score"))
        .filter(col("score") > 0)
        .groupBy("year", "month", "theme")
        .count()
        .groupBy("year", "month")
        .agg(
            F.max("count").alias("total"), map_from_entries(mentions).alias("mentions")
        )
        .withColumn("all_themes", keywords.agg(collect_set("theme")).scalar())
        .withColumn("theme", explode("all_themes"))
        .withColumn("n_mentions", zero_if_null(try_element_at("mentions", "theme")))
        .select(
            "year",
            "month",
            "theme",
            "n_mentions",
            expr("n_mentions / total").alias("share"),
        )
    )
