"""Group columns with similar profiles into families."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.exact import to_hundredths
from plumbline.functions.values import labels_where
from plumbline.operators.suggest import MAX_CATEGORY_VALUES
from plumbline.operators.tallies import non_null_count
from plumbline.schemas import COLUMN_KEY

# Patterns for type names in Spark and common SQL databases, keyed by type category.
_TYPE_NAME_PATTERNS = {
    "whole number": r"^((tiny|small|big)?int(eger|\d*)|(big)?serial)$",
    "fraction": r"^(numeric|number|decimal|real|double|float)",
    "text": r"^(string|text|(var)?char)",
    "time": r"^(date|time)",
    "flag": r"^(bool|bit)",
}

# Percentage metrics used for outlier detection. A column is an outlier if it falls outside its
# family's quartiles by more than both margins below: an IQR multiple and percentage points.
FEATURE_COLUMNS = ("null_pct", "empty_string_pct", "distinct_pct")
_ODD_RANGES, _ODD_POINTS = 3, 20


def _family_label() -> Column:
    type_name = F.lower("data_type")
    type_cases = [
        F.when(type_name.rlike(pattern), label)
        for label, pattern in _TYPE_NAME_PATTERNS.items()
    ]
    distinct_count = F.col("distinct_count")
    role = (
        F.when(F.col("is_primary_key"), "key")
        .when(F.col("is_foreign_key"), "foreign key")
        .when(distinct_count == 0, "unfilled")
        .when(distinct_count == 1, "constant")
        .when(distinct_count >= non_null_count() * 0.99, "key")
        .when(distinct_count <= MAX_CATEGORY_VALUES, "category")
        .when(distinct_count < non_null_count() * 0.05, "repeating")
        .otherwise("varied")
    )
    return F.concat_ws(": ", F.coalesce(*type_cases, F.lit("other")), role)


def classify_column_families(profile_df: DataFrame) -> DataFrame:
    """Put each column of a rich profile in a family such as ``text: category``, and find odd ones.

    A family is what a column holds and the role its values play. Unlike numbered clusters, such a
    name means the same in every run, so rules can be attached to it. What is usual within a family
    is learned from its members, and ``odd_traits`` lists where a member is far from that.
    """
    features = [to_hundredths(F.col(name)).alias(name) for name in FEATURE_COLUMNS]
    features_df = profile_df.select(
        *COLUMN_KEY, _family_label().alias("family"), *features
    )
    # Exact percentiles are cheap: a few dozen families, and 10,001 possible values per metric.
    family_stats_df = features_df.groupBy("family").agg(
        F.count("*").alias("family_size"),
        *(
            F.percentile(name, [0.25, 0.75]).alias(f"usual_{name}")
            for name in FEATURE_COLUMNS
        ),
    )

    def is_outlier(name: str) -> Column:
        p25 = F.col(f"usual_{name}")[0]
        p75 = F.col(f"usual_{name}")[1]
        margin = F.greatest((p75 - p25) * _ODD_RANGES, F.lit(_ODD_POINTS * 100))
        return ~F.col(name).between(p25 - margin, p75 + margin)

    outlier_features = labels_where(
        {name: is_outlier(name) for name in FEATURE_COLUMNS}
    )
    return (
        features_df.join(F.broadcast(family_stats_df), "family")
        .select(
            *COLUMN_KEY, "family", "family_size", outlier_features.alias("odd_traits")
        )
        .withColumn("is_odd", F.size("odd_traits") > 0)
    )
