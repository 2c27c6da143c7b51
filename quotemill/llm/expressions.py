"""Column expressions and DataFrame helpers shared by the corpus operators. None runs Python on the executors."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    floor,
    from_json,
    get,
    length,
    lit,
    log2,
    pmod,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quotemill.operators.ranking import top_n_per_group

# Sampling collects one count per stratum to the driver.
MAX_STRATA = 10_000

_SAMPLE_HASH_RANGE = 1 << 52


def document_key() -> Column:
    """Return a key that identifies documents and sorts them by ``doc_id`` (nulls last), then by text hash.

    Rows with the same id and text count as one document. The key is never null, so it is safe as a join key.
    """
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def collection_literal(value: object, data_type: str) -> Column:
    """Encode a large array or map as a single literal. ``F.lit`` would build an expression for every element."""
    return from_json(lit(json.dumps(value)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark otherwise recomputes it per reference in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the cumulative sums of a non-empty array by stride doubling. Appending to an array would be quadratic."""

    def add_stride(sums: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(F.size(values)))), values, add_stride
        )

    return evaluate_once(numbers, scan)


def find_regex_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``start``, ``end`` and ``value``, with offsets in code points."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, F.size(matches))
        ends = prefix_sums(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value))
        )
        spans = zip_with(
            matches,
            ends,
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(F.size(matches) > 0, spans).otherwise(array())

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), build_spans)


def bounded_sample(
    df: DataFrame, size: int, key: Column, stratum: Column | None = None
) -> DataFrame:
    """Sample at most ``size`` rows, split equally across non-null ``stratum`` values, but at least one per stratum.

    Rows are selected by a hash of ``key``, so the sample does not depend on partitioning. Each stratum is
    first downsampled to a few times its quota, so the shuffle does not grow with the table.
    """
    sample_hash = pmod(xxhash64(key), lit(_SAMPLE_HASH_RANGE))
    hashed_df = df.withColumns(
        {
            "_stratum": lit("") if stratum is None else stratum.cast("string"),
            "_lot": sample_hash,
        }
    )
    counts = (
        hashed_df.filter(col("_stratum").isNotNull())
        .groupBy("_stratum")
        .count()
        .limit(MAX_STRATA + 1)
        .collect()
    )
    if len(counts) > MAX_STRATA:
        raise ValueError(f"cannot sample from more than {MAX_STRATA} classes")
    quota = max(size // max(len(counts), 1), 1)
    hash_cutoffs = {
        name: min(_SAMPLE_HASH_RANGE, _SAMPLE_HASH_RANGE * (2 * quota + 50) // count)
        for name, count in counts
    }
    downsampled_df = hashed_df.filter(
        col("_lot")
        < collection_literal(hash_cutoffs, "map<string, long>")[col("_stratum")]
    )
    return top_n_per_group(downsampled_df, ["_stratum"], ["_lot"], quota).select(
        *df.columns
    )
