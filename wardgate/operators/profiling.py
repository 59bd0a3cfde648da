"""Column profiling across multiple tables at once.

Tables are keyed by source id. All value counts are computed in a single shuffle, and every exact
statistic is derived from those counts, so each distinct value is parsed only once.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardgate.execution import materialize, summary_table
from wardgate.functions.parsing import as_number, is_whole
from wardgate.functions.sql import literal, literals, quoted
from wardgate.operators.rows import aggregate, union_all

Tables = Mapping[str, DataFrame]

COLUMN_KEYS = ["source_id", "column_name"]
NULL_LABEL = "<NULL>"
TOP_VALUES = 50

# A column is numeric if at least this fraction and this count of its non-null values parse as numbers.
MIN_NUMERIC_FRACTION = 0.8
MIN_NUMERIC_VALUES = 5

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
SKETCH_BITS = 14

# The standard key format is a prefix of letters or underscores, followed by digits.
_KEY_FORMAT_REGEX = literal(r"^([A-Za-z_]+)[0-9]+\z")


def _columns(tables: Tables) -> list[tuple[str, str]]:
    return [
        (source_id, name) for source_id, df in tables.items() for name in df.columns
    ]


def _unpivot_tables(tables: Tables) -> DataFrame:
    """Unpivot to one string value per row. Columns are identified by index, which is cheaper to shuffle than a name."""
    unpivoted_dfs, column_offset = [], 0
    for df in tables.values():
        string_casts = ", ".join(f"string({quoted(name)})" for name in df.columns)
        exploded = df.selectExpr(
            f"posexplode(array({string_casts})) AS (place, value_text)"
        )
        unpivoted_dfs.append(
            exploded.selectExpr(f"{column_offset} + place AS column_no", "value_text")
        )
        column_offset += len(df.columns)
    return union_all(unpivoted_dfs)


def _with_column_names(df: DataFrame, tables: Tables) -> DataFrame:
    name_exprs = [
        f"array({literals(values)})[column_no] AS {name}"
        for name, values in zip(COLUMN_KEYS, zip(*_columns(tables)))
    ]
    return df.selectExpr(*name_exprs, "*").drop("column_no")


def _include_all_columns(stats: DataFrame, tables: Tables) -> DataFrame:
    """Add rows for the columns of empty tables, and attach each table's `column_count`."""
    column_metadata = [
        {
            "source_id": source_id,
            "column_name": name,
            "column_count": len(tables[source_id].columns),
        }
        for source_id, name in _columns(tables)
    ]
    columns_df = summary_table(
        stats.sparkSession,
        column_metadata,
        "source_id string, column_name string, column_count int",
    )
    return columns_df.join(stats, COLUMN_KEYS, "left")


def value_counts(tables: Tables) -> DataFrame:
    """Compute `value_count` by `source_id`, `column_name` and `value_text`, including nulls."""
    return _with_column_names(
        aggregate(
            _unpivot_tables(tables), ["column_no", "value_text"], value_count="count(*)"
        ),
        tables,
    )


def build_column_profiles(counts: DataFrame, tables: Tables) -> DataFrame:
    """Compute each column's null fraction, distinct count, inferred kind and, if numeric, summary statistics."""
    # Group values by frequency to use Spark's numerically stable variance, then weight and combine the groups.
    # A column of n rows has fewer than sqrt(2n) such groups.
    frequency_groups = aggregate(
        counts.selectExpr("*", f"{as_number('value_text')} AS number"),
        [*COLUMN_KEYS, "value_count"],
        cells="count(*) * value_count",
        texts="count(value_text)",
        numbers="count(number) * value_count",
        whole=f"bool_and({is_whole('number')})",
        mean="avg(number)",
        variance="var_pop(number)",
        low="min(number)",
        high="max(number)",
    )
    column_window = "OVER (PARTITION BY source_id, column_name)"
    overall_mean = f"try_divide(sum(numbers * mean) {column_window}, sum(numbers) {column_window}) AS overall_mean"
    stats = aggregate(
        frequency_groups.selectExpr("*", overall_mean),
        COLUMN_KEYS,
        row_count="sum(cells)",
        filled="sum(texts * value_count)",
        unique_count="sum(texts)",
        number_count="sum(numbers)",
        all_whole="bool_and(whole)",
        mean_value="max(overall_mean)",
        std_value="sqrt(try_divide(sum(numbers * (variance + pow(mean - overall_mean, 2))), sum(numbers)))",
        min_value="min(low)",
        max_value="max(high)",
    )
    is_numeric = f"number_count >= greatest({MIN_NUMERIC_VALUES}, floor({MIN_NUMERIC_FRACTION} * filled))"
    return _include_all_columns(stats, tables).selectExpr(
        *COLUMN_KEYS,
        "coalesce(row_count, 0) AS row_count",
        "column_count",
        "(row_count - filled) / row_count AS null_fraction",
        "coalesce(unique_count, 0) AS unique_count",
        f"IF({is_numeric}, 'numeric', 'categorical') AS kind",
        *(
            f"IF({is_numeric}, {name}, NULL) AS {name}"
            for name in ("mean_value", "std_value", "min_value", "max_value")
        ),
        "coalesce(number_count, 0) AS number_count",
        "all_whole",
    )


def top_values(
    counts: DataFrame, profiles: DataFrame, limit: int = TOP_VALUES
) -> DataFrame:
    """Return the most frequent values of each categorical column, counting null as the string '<NULL>'."""
    null_label = literal(NULL_LABEL)
    labelled = counts.selectExpr(
        *COLUMN_KEYS, f"coalesce(value_text, {null_label}) AS value_text", "value_count"
    )
    # Null and a literal '<NULL>' may now share a label. Keep both rows with the top values so they can be summed.
    candidates = _top_n_per_column(
        labelled, f"value_text != {null_label}, value_count DESC, value_text", limit + 2
    )
    merged = aggregate(
        candidates, [*COLUMN_KEYS, "value_text"], value_count="sum(value_count)"
    )
    categorical = profiles.where("kind = 'categorical'").selectExpr(
        *COLUMN_KEYS, "row_count"
    )
    return (
        _top_n_per_column(merged, "value_count DESC, value_text", limit)
        .join(categorical, COLUMN_KEYS)
        .selectExpr(
            *COLUMN_KEYS,
            "value_rank",
            "value_text",
            "value_count",
            "value_count / row_count AS fraction",
        )
    )


def _top_n_per_column(df: DataFrame, order_by: str, limit: int) -> DataFrame:
    """Keep the top `limit` rows per column. Spark applies the limit map-side, so no task receives a whole column."""
    rank_expr = f"row_number() OVER (PARTITION BY source_id, column_name ORDER BY {order_by}) AS value_rank"
    return df.selectExpr("*", rank_expr).where(f"value_rank <= {limit}")


def key_shapes(key_counts: DataFrame) -> DataFrame:
    """Summarize key value counts by source, prefix and digit width. Non-standard keys get a null prefix and width."""
    prefix_expr = (
        f"nullif(regexp_extract(value_text, {_KEY_FORMAT_REGEX}, 1), '') AS prefix"
    )
    return aggregate(
        key_counts.where("value_text IS NOT NULL").selectExpr("*", prefix_expr),
        ["source_id", "prefix", "length(value_text) - length(prefix) AS digit_width"],
        row_count="sum(value_count)",
        key_count="count(*)",
        min_key="min(value_text)",
        max_key="max(value_text)",
    )


def get_dominant_key_formats(key_formats: DataFrame) -> DataFrame:
    """Return one row per source with its most frequent `prefix` and `digit_width`, if any, in `main`."""
    dominant_format = (
        "min(struct(-row_count, prefix, digit_width)) FILTER (WHERE prefix IS NOT NULL)"
    )
    return aggregate(key_formats, ["source_id"], main=dominant_format)


def with_dominant_format_flag(key_formats: DataFrame) -> DataFrame:
    """Add `is_main`, which is true for each source's most frequent key format."""
    key_formats = materialize(key_formats, "key-shapes")
    is_main = "coalesce(prefix = main.prefix AND digit_width = main.digit_width, FALSE) AS is_main"
    return key_formats.join(
        F.broadcast(get_dominant_key_formats(key_formats)), "source_id"
    ).selectExpr(*key_formats.columns, is_main)


def estimate_distinct_counts(tables: Tables) -> DataFrame:
    """Return each column's exact non-null count and a HyperLogLog estimate of its distinct count."""
    stats = aggregate(
        _unpivot_tables(tables),
        ["column_no"],
        filled="count(value_text)",
        estimate=f"hll_sketch_estimate(hll_sketch_agg(value_text, {SKETCH_BITS}))",
    )
    return _include_all_columns(_with_column_names(stats, tables), tables).selectExpr(
        *COLUMN_KEYS,
        "coalesce(filled, 0) AS filled_count",
        "coalesce(least(estimate, filled), 0) AS distinct_estimate",
    )


def find_heavy_hitters(tables: Tables, min_fraction: float = 0.01) -> DataFrame:
    """Return every value making up at least `min_fraction` of its column's non-null values, and none below half that.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the total count. It is sized to keep
    this below a quarter of `min_fraction`, and the reporting threshold is three quarters of `min_fraction`.
    """
    threshold = 0.75 * min_fraction
    stats = aggregate(
        _unpivot_tables(tables).where("value_text IS NOT NULL"),
        ["column_no"],
        filled_count="count(*)",
        frequent=f"approx_top_k(value_text, {int(2 / min_fraction)}, {int(20 / min_fraction)})",
    )
    candidates = _with_column_names(stats, tables).selectExpr(
        *COLUMN_KEYS, "filled_count", "inline(frequent) AS (value_text, count_estimate)"
    )
    return candidates.where(
        f"count_estimate >= {literal(threshold)} * filled_count"
    ).selectExpr(*COLUMN_KEYS, "value_text", "filled_count", "count_estimate")
