"""Prepare a dataset as model input: select features, filter incomplete rows and encode labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregame.functions import quoted
from pregame.operators.features import DEFAULT_BLOCKS
from pregame.operators.running import with_row_number
from pregame.schemas import LABELS, NON_FEATURES
from pregame.storage import staged


def feature_columns(dataset: DataFrame) -> list[str]:
    """Return all column names except the identifiers and the label, in schema order."""
    return [name for name in dataset.columns if name not in NON_FEATURES]


def feature_families(features: Sequence[str]) -> dict[str, list[str]]:
    """Group `features` by the block that produces them: `ratings`, `elo`, `round`, `form`, or `other` if none."""
    families = {
        block.name: [name for name in features if name in block.columns]
        for block in DEFAULT_BLOCKS
    }
    families["other"] = [
        name
        for name in features
        if not any(name in members for members in families.values())
    ]
    return {family: names for family, names in families.items() if names}


def has_finite_values(dataset: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate that is true when none of `columns` is null, NaN or infinite."""
    float_cols = {
        name for name, dtype in dataset.dtypes if dtype in ("double", "float")
    }
    checks = [f"{quoted(name)} IS NOT NULL" for name in columns]
    checks += [
        f"abs({quoted(name)}) < double('inf')" for name in columns if name in float_cols
    ]
    return F.expr(" AND ".join(checks or ["true"]))


def is_complete(dataset: DataFrame) -> Column:
    """Return a predicate that is true when a row has a valid label and all its features are finite."""
    has_valid_label = F.expr(f"label IS NOT NULL AND label IN {LABELS}")
    return has_valid_label & has_finite_values(dataset, feature_columns(dataset))


def filter_complete_rows(dataset: DataFrame) -> DataFrame:
    """Keep rows with a valid label and finite features. Missing identifiers are allowed."""
    return dataset.filter(is_complete(dataset))


def with_row_ids(dataset: DataFrame) -> DataFrame:
    """Add a deterministic `row_id` if missing, based on row content rather than file layout."""
    if "row_id" in dataset.columns:
        return dataset
    if "seq" in dataset.columns:
        return dataset.withColumnRenamed("seq", "row_id")
    return staged(
        with_row_number(dataset, [quoted(name) for name in dataset.columns], "row_id")
    )


def unpivot_features(
    df: DataFrame, features: Sequence[str], *id_cols: Column | str
) -> DataFrame:
    """Unpivot `df` to long format: `id_cols`, `slot` (the index into `features`) and `value`."""
    value_exprs = ", ".join(f"double({quoted(name)})" for name in features)
    return df.select(
        *id_cols, F.expr(f"posexplode_outer(array({value_exprs})) AS (slot, value)")
    )


def feature_matrix(dataset: DataFrame, family: str | None = None) -> DataFrame:
    """Select `row_id`, `label`, `label_index` and all features (or one family) from the complete rows.

    `label_index` is the label's zero-based position among the observed labels, sorted alphabetically.
    """
    complete_rows = filter_complete_rows(with_row_ids(dataset))
    features = feature_columns(dataset)
    selected_features = feature_families(features)[family] if family else features
    labels = complete_rows.select(F.array_sort(F.collect_set("label"))).scalar()
    label_index = F.array_position(labels, F.col("label")) - 1
    return complete_rows.select(
        "row_id",
        "label",
        label_index.alias("label_index"),
        *map(quoted, selected_features),
    )
