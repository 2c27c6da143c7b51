"""Exact similarity self-join of documents, using the Jaccard similarity of their word shingles.

Words are split on ASCII whitespace, with A to Z lowercased. A document's shingle set holds its distinct
runs of ``width`` words as 64-bit hashes; a shorter document is a single shingle. Documents with identical
sets form an equivalence *class* and are searched once. Classes that could have a link are indexed in a
token-group matrix, and each one probes only its candidate groups.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    zeroifnull,
)

from quotemill.llm import set_tiles, shingles, token_groups
from quotemill.llm.expressions import document_key
from quotemill.operators.graph import connected_components
from quotemill.operators.skew import broadcast_if_small, lookup_join
from quotemill.session import checkpointed
from quotemill.sources.scratch import Materializer, scratch_tables


def near_duplicate_components(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``class_id`` and ``component_id`` for each row.

    Two documents are linked if their similarity is at least ``threshold``. The class id is the smallest id
    with the same shingle set, and the component id is the smallest id in the connected component. A null or
    blank text has an empty set and is a singleton. Duplicate rows give duplicate results, and different texts
    with the same id are separate documents. A document with a null id is linked as usual, but the component id
    is null only if no member has an id. Other columns are ignored.
    """
    return _compute_components(docs, width, threshold).select(
        "document.doc_id",
        col("size").alias("n_shingles"),
        col("original.doc_id").alias("class_id"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with all its columns, for the first document of each component. All blank documents are kept."""
    representatives = (
        _compute_components(docs, width, threshold)
        .filter(col("document") == col("first"))
        .select("document")
    )
    keyed_docs = docs.select(document_key().alias("document"), struct("*").alias("row"))
    tie_breaker = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy("document").orderBy(tie_breaker)
    )
    deduplicated = keyed_docs.withColumn("copy_number", row_number).filter(
        "copy_number = 1"
    )
    return deduplicated.join(
        representatives.distinct(), "document", "left_semi"
    ).select("row.*")


def find_similar_classes(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return every pair of linked classes, as ``class_id`` and a larger ``other_class_id``.

    A cluster of n near duplicates has up to n(n - 1) / 2 links. ``near_duplicate_components`` avoids listing them.
    """
    with scratch_tables(docs.sparkSession, "jaccard") as materialize:
        index = _Index.of(docs, width, threshold, materialize)
        links = index.between_classes(
            set_tiles.find_all_links(index.seats, index.threshold)
        )
        pairs = links.select(
            least(*links.columns).alias("one"), greatest(*links.columns).alias("other")
        ).distinct()
        id_pairs = pairs.select("one.document.doc_id", "other.document.doc_id")
        return checkpointed(id_pairs.toDF("class_id", "other_class_id"))


def count_links(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` and ``n_links``, the number of other rows linked to it.

    Exact duplicates and repeated rows are counted individually. Null and blank texts have no links, a document
    with a null id is linked as usual, and other columns are ignored. All pairs in a cluster of near duplicates
    are compared, in tiles of bounded size.
    """
    with scratch_tables(docs.sparkSession, "jaccard") as materialize:
        index = _Index.of(docs, width, threshold, materialize)
        by_class = index.rows.filter("size > 0").groupBy("fingerprint")
        classes = by_class.agg(
            F.min("document").alias("original"), count("*").alias("copies")
        )
        classes = materialize(
            classes.join(
                index.candidates.select("fingerprint", "set_id"), "fingerprint", "left"
            )
        )
        candidate_classes = classes.filter(col("set_id").isNotNull())
        assignments = lookup_join(
            index.seats, candidate_classes.select("set_id", "copies"), ["set_id"]
        )
        link_counts = set_tiles.count_linked_copies(assignments, index.threshold).join(
            candidate_classes, "set_id"
        )
        classes = checkpointed(
            classes.join(
                link_counts.select("fingerprint", "linked"), "fingerprint", "left"
            )
        )
    return lookup_join(index.rows, classes, ["fingerprint"], "left").select(
        "document.doc_id",
        coalesce("original", "document")["doc_id"].alias("class_id"),
        (zeroifnull(col("copies") - 1) + zeroifnull("linked")).alias("n_links"),
    )


@dataclass(frozen=True)
class _Index:
    """Similarity index over a corpus.

    ``rows`` summarizes every input row, ``candidates`` holds the classes that could have a link, and ``sets``
    holds their shingle sets. ``seats`` assigns each set to its own group and to the groups it must probe.
    """

    threshold: Fraction
    rows: DataFrame
    candidates: DataFrame
    sets: DataFrame
    seats: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        width: int,
        min_similarity: float,
        materialize: Materializer,
    ) -> "_Index":
        if width < 1 or not 0 < min_similarity <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        threshold = Fraction(min_similarity).limit_denominator(10_000)
        texts = docs.select(
            document_key().alias("document"), col("text").cast("string")
        )
        summaries = checkpointed(
            shingles.summarize_shingle_sets(texts, width, threshold)
        )

        by_class = shingles.prune_isolated_sets(
            summaries, texts, width, threshold
        ).groupBy("fingerprint", "size")
        representatives = by_class.agg(F.min("document").alias("document"))
        candidates = broadcast_if_small(
            representatives.withColumn("set_id", monotonically_increasing_id()),
            materialize,
        )
        shingle_rows = materialize(
            shingles.explode_shingles(
                texts.join(candidates, "document").select("set_id", "text"), width
            )
        )
        sets = materialize(
            token_groups.build_set_index(
                shingle_rows, candidates.select("set_id", "size"), threshold
            )
        )

        probes = sets.drop("group").join(
            broadcast_if_small(token_groups.find_candidate_groups(sets), materialize),
            "set_id",
        )
        assignments = sets.withColumn("answers", lit(True)).unionByName(
            probes.withColumn("answers", lit(False))
        )
        return cls(
            threshold,
            summaries,
            candidates,
            sets,
            assignments.withColumn("asks", lit(True)),
        )

    def between_classes(self, links: DataFrame) -> DataFrame:
        """Replace the set id at each end of a link with its class's first ``document`` and ``fingerprint``."""
        for endpoint_col in links.columns:
            class_lookup = self.candidates.select(
                "set_id", struct("document", "fingerprint")
            ).toDF(endpoint_col, f"class_of_{endpoint_col}")
            links = links.join(class_lookup, endpoint_col).drop(endpoint_col)
        return links


def _compute_components(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Compute the class and connected component of each row.

    Returns ``document``, ``size``, and the first document of its class (``original``) and component (``first``).
    """
    with scratch_tables(docs.sparkSession, "jaccard") as materialize:
        index = _Index.of(docs, width, threshold, materialize)
        links = set_tiles.find_spanning_links(
            index.seats, index.sets, index.threshold, materialize
        )
        components = connected_components(index.between_classes(links))

    class_components = components.select(
        "node.fingerprint", col("component.document").alias("first")
    )
    classes = (
        index.rows.filter("size > 0")
        .unionByName(class_components, allowMissingColumns=True)
        .groupBy("fingerprint")
        .agg(F.min("document").alias("original"), F.min("first").alias("first"))
    )
    return lookup_join(index.rows, classes, ["fingerprint"], "left").select(
        "document",
        "size",
        coalesce("original", "document").alias("original"),
        coalesce("first", "original", "document").alias("first"),
    )
