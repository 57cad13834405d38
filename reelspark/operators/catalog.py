"""Clean and deduplicate the suppliers' raw movie and series records into a single catalog."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from reelspark.functions.content import MOVIES, SERIES
from reelspark.functions.numbers import finite_float, format_fixed_point, plain_text
from reelspark.functions.text import (
    NOT_AVAILABLE,
    UNKNOWN,
    null_if_missing,
    is_filled,
    or_else,
    or_empty,
)
from reelspark.operators.scale.ranking import latest_per_key
from reelspark.schemas import CATALOG_FIELDS, NUMERIC_FIELDS, TITLE_FIELDS

CATALOG_KEY = ["imdb_id", "content_type"]

# The series supplier's placeholders for a missing id. Matching is exact, so `na` and ` N/A` are valid ids.
MISSING_IDS = ("", "N/A", "n/a", "NA")
# Columns exported to the recommender.
ITEM_EXPORT_FIELDS = {
    MOVIES: ("item_id", "title", "genre", "release_year"),
    SERIES: ("item_id", "title", "genre"),
}

_DELIVERY_COLUMNS = ("line_no", "delivery")


def add_missing_columns(raw: DataFrame, content_type: str) -> DataFrame:
    """Add the content type's missing columns. A missing id column is copied from the other id; the rest are null."""
    existing_cols = set(raw.columns)
    id_cols = [name for name in ("imdb_id", "item_id") if name in existing_cols]
    if not id_cols:
        raise ValueError(
            f"The {content_type} catalog has neither an imdb_id nor an item_id column"
        )
    defaults = dict.fromkeys(TITLE_FIELDS[content_type], lit(None).cast("string"))
    defaults.update(imdb_id=col(id_cols[0]), item_id=col(id_cols[0]))
    return raw.withColumns(
        {
            name: default
            for name, default in defaults.items()
            if name not in existing_cols
        }
    )


def _id_checks(content_type: str) -> dict[str, Column]:
    """Return the id validation rules. Movies need a non-empty `imdb_id`; series need both ids, with no placeholders."""
    if content_type == MOVIES:
        return {"valid_imdb_id": col("imdb_id") != ""}
    return {
        f"valid_{name}": ~col(name).isin(*MISSING_IDS)
        for name in ("item_id", "imdb_id")
    }


def _has_valid_ids(content_type: str) -> Column:
    return reduce(operator.and_, _id_checks(content_type).values())


def stage_count_exprs(df: DataFrame, content_type: str) -> dict[str, Column]:
    """Build aggregates that count the rows read and left after each filter. Expects `add_missing_columns` output."""
    data_cols = (
        col(f"`{name}`") for name in df.columns if name not in _DELIVERY_COLUMNS
    )
    checks = {
        "not_empty": reduce(operator.or_, map(is_filled, data_cols)),
        **_id_checks(content_type),
    }
    count_exprs = {"read": count(lit(1))}
    passes_checks = lit(True)
    for stage, check in checks.items():
        passes_checks &= check
        count_exprs[stage] = count_if(passes_checks)
    return count_exprs


def clean_titles(raw: DataFrame, content_type: str) -> DataFrame:
    """Drop rows without valid ids (including empty rows), parse numeric fields and fill missing text with `''`.

    Whitespace and case are preserved. Columns outside the content type's schema, such as the supplier's error
    message, are dropped.
    """
    cleaned_cols = (
        (finite_float(col(name)) if name in NUMERIC_FIELDS else or_empty(name)).alias(
            name
        )
        for name in TITLE_FIELDS[content_type]
    )
    return (
        add_missing_columns(raw, content_type)
        .filter(_has_valid_ids(content_type))
        .select("line_no", *cleaned_cols)
    )


def get_latest_titles(cleaned: DataFrame) -> DataFrame:
    """Deduplicate by `imdb_id`, keeping the entire row with the highest `line_no`."""
    return latest_per_key(cleaned, ["imdb_id"], "line_no")


def merge_title_versions(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the row to upsert for each id in `updates`: the one with the highest `line_no`, plus a `versions` count.

    A bulk-loaded title counts as one version.
    """
    matched = existing.join(
        updates.select("imdb_id").distinct(), "imdb_id", "left_semi"
    )
    all_versions = matched.unionByName(updates, allowMissingColumns=True).fillna(
        {"versions": 1}
    )
    merged = all_versions.groupBy("imdb_id").agg(
        max_by(struct(*updates.columns), "line_no").alias("line"),
        F.sum("versions").alias("versions"),
    )
    return merged.select("line.*", "versions")


def union_content(tables_by_type: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables by column name, adding a `content_type` column and filling missing columns with null."""
    tagged = (
        df.select(lit(content_type).alias("content_type"), "*")
        for content_type, df in tables_by_type.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def union_catalog(titles_by_type: Mapping[str, DataFrame]) -> DataFrame:
    """Union the deduplicated movie and series tables into the catalog that downstream jobs read."""
    return union_content(titles_by_type).select("content_type", *CATALOG_FIELDS)


def build_catalog(raw_by_type: Mapping[str, DataFrame]) -> DataFrame:
    """Build the catalog from raw records, equivalent to an initial load into empty tables."""
    return union_catalog(
        {
            content_type: get_latest_titles(clean_titles(raw, content_type))
            for content_type, raw in raw_by_type.items()
        }
    )


def audit_cleaning_stages(raw: DataFrame, content_type: str) -> DataFrame:
    """Count the rows remaining and dropped at each cleaning stage in a single scan."""
    df = add_missing_columns(raw, content_type)
    count_exprs = stage_count_exprs(df, content_type)
    count_exprs["stored"] = count_distinct(
        when(_has_valid_ids(content_type), col("imdb_id"))
    )
    stages = list(count_exprs)
    stage_structs = (
        struct(
            lit(stage).alias("stage"),
            lit(stage_no).alias("stage_no"),
            col(stage).alias("row_count"),
            (col(previous_stage) - col(stage)).alias("dropped"),
        )
        for stage_no, (previous_stage, stage) in enumerate(
            zip([stages[0], *stages], stages), start=1
        )
    )
    return df.agg(*(expr.alias(stage) for stage, expr in count_exprs.items())).select(
        inline(array(*stage_structs))
    )


def split_newest_delivery(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw records into those from earlier deliveries and those from the latest delivery."""
    latest_delivery = lit(raw.agg(F.max("delivery")).first()[0])
    return raw.filter(col("delivery") < latest_delivery), raw.filter(
        col("delivery") == latest_delivery
    )


def classify_merge_actions(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify the effect of upserting `updates` on each key as `inserted`, `kept`, `unchanged` or `updated`."""
    old = existing.select(*CATALOG_KEY, struct(*CATALOG_FIELDS).alias("old"))
    new = updates.select(*CATALOG_KEY, struct(*CATALOG_FIELDS).alias("new"))
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "kept")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    return old.join(new, CATALOG_KEY, "full").select(
        *CATALOG_KEY, action.alias("merge_action")
    )


def to_serving_format(titles: DataFrame, content_type: str) -> DataFrame:
    """Format stored titles for serving: every field becomes a string, with `''` for missing numbers."""
    return titles.select(
        *(
            or_empty(plain_text(col(name)) if name in NUMERIC_FIELDS else name).alias(
                name
            )
            for name in TITLE_FIELDS[content_type]
        )
    )


def title_cards(catalog: DataFrame) -> DataFrame:
    """Build a display card for each title, with defaults for missing details and null for an unavailable poster."""
    detail_cols = ("title", "release_year", "genre", "director", "plot")
    poster = null_if_missing(col("poster"))
    return catalog.select(
        "content_type",
        "imdb_id",
        *(or_else(name, lit(UNKNOWN)).alias(name) for name in detail_cols),
        coalesce(format_fixed_point(col("imdb_rating"), 1), lit(NOT_AVAILABLE)).alias(
            "rating"
        ),
        poster.alias("poster"),
        poster.isNotNull().alias("has_poster"),
    )


def preview(df: DataFrame, order_cols: list[str], n: int = 5) -> DataFrame:
    """Return the first `n` rows ordered by `order_cols`, for spot-checking a load."""
    return df.orderBy(*order_cols).limit(n)


def find_orphan_ids(sources: Mapping[str, DataFrame], catalog: DataFrame) -> DataFrame:
    """Return referenced `(content_type, imdb_id)` keys missing from the catalog, with a row count per source."""
    tagged = (
        df.select(*CATALOG_KEY, lit(name).alias("source"))
        for name, df in sources.items()
    )
    ref_counts = reduce(DataFrame.union, tagged).groupBy(*CATALOG_KEY)
    ref_counts = ref_counts.agg(
        *(count_if(col("source") == name).alias(name) for name in sources)
    )
    return ref_counts.join(catalog, CATALOG_KEY, "left_anti").select(
        "content_type", "imdb_id", *sources
    )
