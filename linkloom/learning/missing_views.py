"""Imputation of missing page view counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull

from linkloom.learning import ridge
from linkloom.scratch import materialize
from linkloom.search.documents import sanitize

FEATURES = ("score", "editcount", "descriptionsize")


def impute_missing_views(features: DataFrame, scores: DataFrame) -> DataFrame:
    """Return ``was_missing`` and ``log_views`` (``ln(1 + views)``) for every publishable page.

    Missing values are predicted from log-transformed rank score, edit count and text size, using a
    ridge regression fitted on the pages with known views.
    """
    publishable = sanitize(features.dropna(subset=["title", "description"]))
    pages = publishable.join(
        scores.select("page_id", "score"), "page_id", "left"
    ).selectExpr(
        "page_id",
        "ln(1 + pageview) AS log_views",
        *[f"ln(1 + nvl({name}, 0)) AS {name}" for name in FEATURES],
    )
    pages = materialize(pages)
    moments = ridge.compute_moments(
        pages.where("log_views IS NOT NULL"), FEATURES, "log_views"
    )
    model = ridge.fit(moments.values(), FEATURES)
    return pages.select(
        "page_id",
        isnull("log_views").alias("was_missing"),
        coalesce("log_views", model.prediction).alias("log_views"),
    )
