"""Predict a product's category from its name and price using naive Bayes.

The model is a table of per-category term weights that is joined to the products, so the vocabulary
does not have to fit on one machine. Each product is scored against nearly every category, so products
are repartitioned based on the number of product-category pairs before the weights are exploded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    inline_outer,
    lit,
    log,
    log1p,
    log2,
    lower,
    min_by,
    regexp_extract_all,
    size,
    struct,
)

from tillmark.operators.joins import get_partition_count
from tillmark.operators.top import get_top_n_per_group
from tillmark.reports import facts
from tillmark.sources.shop import Shop
from tillmark.workspace import materialize

# Dirichlet smoothing: the total pseudo-count per category, distributed by catalog-wide term frequency.
SMOOTHING_TERMS = 100


def _extract_terms() -> Column:
    """Return the distinct words in the product name plus one term for the log2 price bucket."""
    words = regexp_extract_all(lower("product_name"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    price_bucket = floor(log2(greatest("price", lit(1)))).cast("string")
    return array_append(array_distinct(words), concat(lit("price:"), price_bucket))


def _to_fixed_point(log_value: Column) -> Column:
    """Convert to fixed point, so sums are order-independent and identical products get identical predictions."""
    return F.round(log_value * 1_000_000).cast("long")


def suggest_categories(train_df: DataFrame, products: DataFrame) -> DataFrame:
    """Train on `train_df` and add a `predicted_category` to `products`. Both use the `facts.catalog` schema.

    A product that shares no term with the training data falls back to the most frequent category.
    """
    category_stats = materialize(
        train_df.groupBy("category").agg(
            count("*").alias("products"), F.sum(size(_extract_terms())).alias("terms")
        )
    )
    most_frequent = min_by("category", struct(-col("products"), "category"))
    total_terms, default_category, category_count = category_stats.agg(
        F.sum("terms"), most_frequent, count("*")
    ).first()
    num_partitions = max(
        get_partition_count(products.count() * category_count),
        products.sparkSession.sparkContext.defaultParallelism,
    )

    term_prob = F.sum("count").over(Window.partitionBy("term")) / lit(total_terms)
    weights = materialize(
        train_df.select("category", explode(_extract_terms()).alias("term"))
        .groupBy("term", "category")
        .count()
        .select(
            "term",
            "category",
            _to_fixed_point(log1p(col("count") / term_prob / SMOOTHING_TERMS)).alias(
                "points"
            ),
        )
        .groupBy("term")
        .agg(collect_list(struct("category", "points")).alias("weights"))
    )
    # If Spark broadcasts the weights, the join preserves the partitioning and the second shuffle is skipped.
    scores = (
        products.repartition(num_partitions, "product_id")
        .select("product_id", _extract_terms().alias("terms"))
        .select(
            "product_id", size("terms").alias("length"), explode("terms").alias("term")
        )
        .join(weights, "term", "left")
        .repartition(num_partitions, "product_id")
        .select("product_id", "length", inline_outer("weights"))
        .groupBy("product_id", "length", "category")
        .agg(F.sum("points").alias("points"))
    )

    base_score = log("products") + col("length") * log(
        SMOOTHING_TERMS / (col("terms") + SMOOTHING_TERMS)
    )
    order_by = [(col("points") + _to_fixed_point(base_score)).desc(), "category"]
    predictions = get_top_n_per_group(
        scores.join(category_stats, "category"), ["product_id"], order_by, 1
    )
    return products.join(
        predictions.select("product_id", col("category").alias("best")),
        "product_id",
        "left",
    ).select(
        *products.columns,
        coalesce("best", lit(default_category)).alias("predicted_category"),
    )


def predict_missing_categories(shop: Shop, holdout_modulus: int = 5) -> DataFrame:
    """Predict categories for uncategorized products.

    Products whose id is a multiple of `holdout_modulus` are held out from training and also get a
    prediction, so accuracy can be estimated by comparing it with their actual category.
    """
    catalog = facts.catalog(shop)
    is_train = facts.is_set("category") & (col("product_id") % holdout_modulus != 0)
    predictions = suggest_categories(
        catalog.filter(is_train), catalog.filter(~is_train)
    )
    return predictions.select("product_id", "category", "predicted_category")
