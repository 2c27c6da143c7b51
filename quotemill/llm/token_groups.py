"""Token-group matrix: an exact index for set similarity search (Li et al., 2021).

Similar sets are grouped together, and the matrix stores the union of each group's tokens. A set's overlap
with that union is an upper bound on its overlap with any member, so only groups whose bound reaches the
threshold need to be searched. The grouping affects performance but never the result.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    bool_or,
    ceil,
    col,
    collect_set,
    count_if,
    greatest,
    least,
    lit,
    log,
    posexplode,
    size,
    sort_array,
    struct,
)

from quotemill.operators.skew import lookup_join

# Tokens found in more sets than this are treated as common: they match many groups and prune poorly.
_RARE_SETS = 64


def build_set_index(
    set_tokens: DataFrame, set_sizes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build the set index from ``set_tokens`` (``set_id``, ``token``) and ``set_sizes`` (``set_id``, ``size``).

    ``tokens`` lists the tokens shared with at least one other set, by ascending frequency; the first ``rare``
    of them are rare tokens. Any two sets that reach the threshold share a *prefix token*, one that is among the
    first ``prefix`` tokens of both. ``group`` is a MinHash of the tokens with near-median frequency, which excludes
    both a near-duplicate's own edits and boilerplate. ``centrality`` is high for sets that overlap most with others.
    """
    frequencies = (
        set_tokens.groupBy("token")
        .agg(F.count("*").alias("frequency"))
        .filter(col("frequency") > 1)
    )
    sorted_tokens = sort_array(collect_set(struct("frequency", "token")))
    token_sets = (
        lookup_join(set_tokens, frequencies, ["token"])
        .groupBy("set_id")
        .agg(sorted_tokens.alias("shared"))
    )

    shared_tokens = col("shared")
    frequency = col("shared.frequency")
    median = shared_tokens[(size(shared_tokens) / 2).cast("int")]["frequency"]
    typical_tokens = F.filter(
        shared_tokens, lambda entry: entry["frequency"].between(median / 2, median * 2)
    )
    rare_tokens = F.filter(
        shared_tokens, lambda entry: entry["frequency"] <= _RARE_SETS
    )
    log_frequency_sum = aggregate(
        frequency, lit(0.0), lambda acc, count: acc + log(count)
    )
    prefix_length = (
        size(shared_tokens)
        - ceil(col("size") * threshold.numerator / threshold.denominator)
        + 1
    )
    return (
        token_sets.join(set_sizes, "set_id")
        .filter(prefix_length > 0)
        .select(
            "set_id",
            "size",
            shared_tokens["token"].alias("tokens"),
            prefix_length.cast("int").alias("prefix"),
            size(rare_tokens).alias("rare"),
            array_min(typical_tokens["token"]).alias("group"),
            (log_frequency_sum / col("size")).alias("centrality"),
        )
    )


def build_token_group_matrix(set_index: DataFrame) -> DataFrame:
    """Return the sparse matrix as (``group``, ``token``) rows; ``leads`` marks a prefix token of any group member.

    A common token is stored only where it is a prefix token, and is otherwise assumed to be in every group.
    A group's token union is never collected in a single task.
    """
    group_tokens = set_index.select(
        "group", "prefix", _explode_prefix_tokens(greatest("prefix", "rare"))
    )
    return group_tokens.groupBy("group", "token").agg(
        bool_or(col("place") < col("prefix")).alias("leads")
    )


def find_candidate_groups(set_index: DataFrame) -> DataFrame:
    """Return (``set_id``, ``group``) rows for the groups each set must search in addition to its own.

    Each set probes the matrix with its rarest tokens. Every rare token missing from a group lowers the overlap
    bound, and ``prefix`` misses put it below the threshold. A match between two groups only has to be found in
    one direction, so sets probe groups with a smaller MinHash, where most members of a cluster end up.
    """
    num_probes = greatest("prefix", least(2 * col("prefix"), col("rare")))
    probe_cols = ["set_id", "prefix", "probed_rare"]
    probes = set_index.withColumn("probed_rare", least(num_probes, "rare"))
    probes = probes.select(
        *probe_cols, col("group").alias("own_group"), _explode_prefix_tokens(num_probes)
    )
    hits = lookup_join(probes, build_token_group_matrix(set_index), ["token"]).filter(
        col("group") < col("own_group")
    )
    bounds = hits.groupBy(*probe_cols, "group").agg(
        bool_or(col("leads") & (col("place") < col("prefix"))).alias("leading_hit"),
        (col("probed_rare") - count_if(col("place") < col("probed_rare"))).alias(
            "missing"
        ),
    )
    return bounds.filter(col("leading_hit") & (col("missing") < col("prefix"))).select(
        "set_id", "group"
    )


def _explode_prefix_tokens(num_tokens: Column) -> Column:
    return posexplode(F.slice("tokens", 1, num_tokens)).alias("place", "token")
