"""Jobs that fit and save the rating- and text-based recommenders and summarize their datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    struct,
)

from tidecast.functions.numbers import null_if_non_finite
from tidecast.operators.ordering import get_first_rows
from tidecast.operators.summaries import PREVIEW_ROWS
from tidecast.recommend import ratings as by_ratings
from tidecast.recommend import texts as by_text
from tidecast.session import materialize
from tidecast.sources.outputs import Output


def _collect_sorted_structs(*columns: str) -> Column:
    return sort_array(collect_list(struct(*columns)))


def _preview(df: DataFrame) -> Column:
    """Return the first rows as an array of structs. The first column must be ``seq``."""
    return (
        get_first_rows(df, [], ["seq"], PREVIEW_ROWS)
        .agg(_collect_sorted_structs(*df.columns))
        .scalar()
    )


def recommend_to_first_users(
    ratings: DataFrame,
    output: Output,
    source: str,
    group_keys: Sequence[str] = (),
    order_col: str = "seq",
) -> DataFrame:
    """Recommend items to the first users of each dataset.

    The k-NN model consists only of the rating matrix, which is saved as ``ratings_model``.
    """
    matrix = by_ratings.rating_matrix(ratings, group_keys, order_col)
    matrix = output.save_models(matrix, source, "ratings_model").select(*matrix.columns)
    users = materialize(by_ratings.sample_users(ratings, group_keys, order_col))
    neighbours = by_ratings.user_neighbours(matrix, group_keys, users)
    return materialize(
        by_ratings.recommend_user_knn(matrix, neighbours, group_keys).drop("n_raters")
    )


def summarize_ratings(
    ratings: DataFrame, output: Output, source: str = "ratings"
) -> DataFrame:
    """Count users and items, recommend to the first users, and write the JSON ``ratings_summary``.

    With fewer than two users there are no neighbours, so no model is fitted or saved.
    """
    matrix = by_ratings.rating_matrix(ratings)
    counts = by_ratings.ratings_summary(ratings).first()
    count_columns = {
        name: lit(counts[name]).cast("bigint") for name in ("n_users", "n_items")
    }
    if counts.n_users >= 2:
        recommendations = recommend_to_first_users(ratings, output, source)
    else:
        recommendations = matrix.limit(0).select(
            "user_id", lit(0).alias("rank"), "item_id", col("rating").alias("score")
        )
    preview_input = ratings.select(
        "seq", "user_id", "item_id", null_if_non_finite("rating").alias("rating")
    )
    summary = recommendations.agg(
        _collect_sorted_structs(*recommendations.columns).alias("recommendations")
    )
    output.json(
        "ratings_summary",
        summary.withColumns({**count_columns, "preview": _preview(preview_input)}),
    )
    return recommendations.withColumns(count_columns)


def build_item_similarities(
    texts: DataFrame, output: Output, source: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Find similar items within each dataset.

    Saves ``vocabulary`` and ``term_weights``, and writes one JSON record per item as
    ``similar_items``, since a single record for a whole catalogue would be unbounded in size.
    """
    model = by_text.weigh_terms(texts, group_keys)
    output.save_models(model.vocabulary, source, "vocabulary")
    weights = output.save_models(model.weights, source, "term_weights")
    similarities_by_item = (
        by_text.similar_items(weights, group_keys)
        .groupBy(*group_keys, "item_id")
        .agg(
            _collect_sorted_structs("rank", "similar_item_id", "score").alias("similar")
        )
    )
    return output.json("similar_items", similarities_by_item).select(
        *group_keys, "item_id", inline("similar")
    )


def summarize_items(
    items: DataFrame, output: Output, source: str = "item_texts"
) -> DataFrame:
    """Return the most similar items for each item and write the JSON ``items_summary``."""
    texts = by_text.item_texts(items)
    similarities = build_item_similarities(texts, output, source)
    preview_input = items.select(
        "seq", *[name for name in items.columns if name != "seq"]
    )
    summary = texts.agg(count("*").alias("n_items")).withColumns(
        {
            "similar_items": lit(output.path("similar_items")),
            "preview": _preview(preview_input),
        }
    )
    output.json("items_summary", summary)
    return similarities
