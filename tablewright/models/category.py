"""A decision list (Yarowsky, ACL 1994) that predicts a product's category from its name and price.

The features (the ``clue`` column) are the name's unigrams and bigrams and the price bucket.
Training finds each feature's most frequent category and how reliably it predicts that category; a
product is assigned the category of its most reliable feature. The model is a table with one row
per feature, so neither the vocabulary nor the categories have to fit in one machine's memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, expr, lit, regexp_extract_all

from tablewright.functions.text import SPACE
from tablewright.operators.joins import join_lookup
from tablewright.operators.sizing import stage_for_size_stats

# Pseudocount of negative examples per feature, so that a rare feature can't look fully reliable.
_SMOOTHING = 2


def _extract_features(products: DataFrame, passthrough_column: str) -> DataFrame:
    """Return one row per product and feature. The empty feature, shared by all, is the prior."""
    words = regexp_extract_all("product_name", lit(rf"[^{SPACE}\p{{P}}]+"), 0)
    exploded_df = products.withColumn("words", coalesce(words, array())).selectExpr(
        passthrough_column,
        "price",
        "words",
        "posexplode(array_append(words, NULL)) AS (position, word)",
    )
    return exploded_df.selectExpr(
        passthrough_column,
        """explode(IF(word IS NULL,
                      array('', '#' || floor(2 * log2(price))),
                      array(word, word || ' ' || get(words, position + 1)))) AS clue""",
    ).filter("clue IS NOT NULL")


def train(examples: DataFrame) -> DataFrame:
    """Learn ``clue``, ``prediction`` and ``reliability`` from cleaned names, prices and categories."""
    return (
        _extract_features(examples, "category")
        .groupBy("clue", "category")
        .agg(expr("count(*) AS seen"))
        .groupBy("clue")
        .agg(
            expr("min((-seen AS lead, category)).category AS prediction"),
            expr(f"max(seen) / (sum(seen) + {_SMOOTHING}) AS reliability"),
        )
    )


def predict(products: DataFrame, model: DataFrame, key: str) -> DataFrame:
    """Add ``predicted_category``, which is null only if the model had no training examples."""
    predictions_df = (
        join_lookup(
            _extract_features(products, key),
            stage_for_size_stats(model),
            "clue",
            row_id=key,
        )
        .groupBy(key)
        .agg(expr("max((reliability, prediction)).prediction AS predicted_category"))
    )
    return join_lookup(products, predictions_df, key, balanced=True)
