"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

Two documents match if their shingle sets meet the similarity threshold, and duplicate groups are
the connected components of the match graph. Comparing all pairs in a bucket would take quadratic
time when many documents are duplicates or share a passage. Instead:

1. Documents with identical shingle sets are deduplicated by digest, leaving one representative.
2. Each document is verified against the bucket leader with which it shares the most bands. A
   bucket is resolved if all its members then belong to one component.
3. Members of unresolved buckets are indexed by their rarest shingles, at least one of which any
   matching pair must share (prefix filtering). Within each posting list, pivots are verified
   against members of other components until no list spans multiple components.

A pair that shares a bucket is therefore skipped only if it is already in one component or is
provably below the threshold. Candidates are never capped, and only counts reach the driver.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from roomtide.functions.columns import alias_columns
from roomtide.llm.batches import BroadcastModel, to_signed_hash_lists, map_chunks
from roomtide.llm.components import connected_components
from roomtide.llm.minhash import SUMMARY_SCHEMA, CirculantMinHash, compute_shingle_sets
from roomtide.llm.tables import join_by_id, sanitize_text
from roomtide.operators.lookups import lookup_join, measured, measured_join
from roomtide.storage.scratch import Stage, staging, stored

MIN_JACCARD_PERCENT = 75
_INITIAL_PIVOTS = 4
# Up to this limit, each task can reduce a posting list to its top-k pivots before the shuffle.
_MAX_PIVOTS = 1000


def group_near_duplicates(
    docs: DataFrame,
    minhash: CirculantMinHash = CirculantMinHash(),
    min_percent: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Documents match if their Jaccard similarity is at least ``min_percent`` percent.
    ``component_id`` is the smallest id in the component, and that document is kept. Rows with a
    null id or a null, empty or blank text match nothing and are kept. Rows that share an id are
    treated as one document, with the matches of all their texts.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    broadcast_minhash = BroadcastModel(spark, minhash)
    summary = map_chunks(
        lambda chunk: broadcast_minhash.value.summarise(chunk),
        SUMMARY_SCHEMA,
        col("text"),
    )

    with staging(spark) as stage:
        signatures = stage(
            texts.select("doc_id", summary.alias("set")).select("doc_id", "set.*")
        )
        valid_signatures = signatures.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        duplicates = stage(_find_duplicate_shingle_sets(valid_signatures))
        members = stage(
            _find_shared_buckets(
                join_by_id(valid_signatures, duplicates, "anti", ["doc_id", "digest"])
            )
        )
        leader_pairs = stage(_get_most_frequent_leaders(members))
        shingle_sets = stage(
            _build_shingle_sets(
                join_by_id(texts, leader_pairs, "semi"), minhash.shingle_words
            )
        )

        edges = stage(
            _verify_candidate_pairs(
                leader_pairs.dropna(), shingle_sets, shingle_sets, min_percent
            )
        )
        components = connected_components(
            edges.union(duplicates.select("doc_id", "original")), stage
        )
        unresolved = stage(_find_unresolved_documents(members, components))
        postings = _build_prefix_index(
            join_by_id(shingle_sets, unresolved, "inner"), min_percent
        )
        components = _merge_until_converged(
            stage(postings), shingle_sets, components, min_percent, stage
        )

        grouped = _with_component(signatures.select("doc_id", "n_shingles"), components)
        result = stored(grouped.withColumnRenamed("component", "component_id"))
    return result.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame,
    minhash: CirculantMinHash = CirculantMinHash(),
    min_percent: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, with all their columns.

    Rows with the same id and text are deduplicated. All rows with a null id are retained.
    """
    id_counts = (
        group_near_duplicates(docs, minhash, min_percent)
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = stored(id_counts.filter(~col("kept") | (col("count") > 1)))
    unique_docs = join_by_id(docs, duplicate_ids.select("doc_id"), "anti")
    repeated_docs = join_by_id(
        docs, duplicate_ids.filter("kept").select("doc_id"), "semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"])).to(
        docs.schema.toNullable()
    )


def _find_duplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return documents with the same shingle set as a smaller id, given as ``original``."""
    digests = signatures.select("doc_id", "digest")
    originals = _aggregate_multi_value_keys(digests, "digest", "doc_id").toDF(
        "digest", "original"
    )
    return lookup_join(digests, originals, ["digest"], "inner").filter(
        "doc_id != original"
    )


def _find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, with each bucket's smallest id as ``leader``."""
    members = signatures.select("doc_id", explode("buckets").alias("bucket"))
    leaders = _aggregate_multi_value_keys(members, "bucket", "doc_id").toDF(
        "bucket", "leader"
    )
    return lookup_join(members, leaders, ["bucket"], "inner")


def _aggregate_multi_value_keys(
    df: DataFrame, key: str, value: str, *extra_aggs: Column
) -> DataFrame:
    """Return keys with multiple distinct values, their minimum as ``first``, and ``extra_aggs``."""
    value_ranges = df.groupBy(key).agg(
        *alias_columns(first=F.min(value), last=F.max(value)), *extra_aggs
    )
    return value_ranges.filter(col("first") < col("last")).drop("last")


def _get_most_frequent_leaders(members: DataFrame) -> DataFrame:
    """Return each document's most frequent bucket leader other than itself, or null if none."""
    leader_counts = members.groupBy("doc_id", "leader").count()
    sort_key = when(col("leader") != col("doc_id"), struct(-col("count"), "leader"))
    return leader_counts.groupBy("doc_id").agg(
        F.min(sort_key)["leader"].alias("other_id")
    )


def _build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    shingles = map_chunks(
        lambda chunk: to_signed_hash_lists(compute_shingle_sets(chunk, shingle_words)),
        "array<long>",
        col("text"),
    )
    return texts.distinct().select(
        "doc_id", *alias_columns(version=xxhash64("text"), shingles=shingles)
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, min_percent: int
) -> Column:
    """Check the Jaccard threshold, given two sets' intersection size and the sum of their sizes."""
    return 100 * overlap.cast("long") >= min_percent * (
        total_size.cast("long") - overlap
    )


def _verify_candidate_pairs(
    pairs: DataFrame, doc_sets: DataFrame, other_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the (``doc_id``, ``other_id``) pairs whose full shingle sets meet the threshold."""
    other_sets = other_sets.select(*alias_columns(other_id="doc_id", others="shingles"))
    joined = lookup_join(
        pairs, doc_sets.select("doc_id", "shingles"), ["doc_id"], "inner"
    )
    joined = lookup_join(joined, other_sets, ["other_id"], "inner")
    overlap = size(array_intersect("shingles", "others"))
    is_match = _meets_jaccard_threshold(
        overlap, size("shingles") + size("others"), min_percent
    )
    return joined.filter(is_match).select("doc_id", "other_id")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_by_id(df.drop("component"), components, "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _find_unresolved_documents(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the id and component of each document that shares a bucket with another component."""
    grouped = _with_component(members, components)
    unresolved_buckets = _aggregate_multi_value_keys(grouped, "bucket", "component")
    return (
        lookup_join(grouped, unresolved_buckets, ["bucket"], "semi")
        .select("doc_id", "component")
        .distinct()
    )


def _build_prefix_index(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Index each set by every shingle that could be the rarest one it shares with a new match.

    ``reach`` is an upper bound on their overlap: that shingle plus the set's more frequent ones.
    Shingles that occur in only one component are ignored, so a document whose shingles are mostly
    unique to itself or its component is not indexed.
    """
    doc_shingles = shingle_sets.select(
        "doc_id",
        "version",
        "component",
        *alias_columns(size=size("shingles"), shingle=explode("shingles")),
    )
    shared_shingles = _aggregate_multi_value_keys(
        doc_shingles, "shingle", "component", count("*").alias("holders")
    )
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        desc("holders"), "shingle"
    )
    return (
        lookup_join(doc_shingles, shared_shingles, ["shingle"], "inner")
        .withColumn("reach", row_number().over(frequency_window))
        .filter(
            _meets_jaccard_threshold(
                col("reach"), col("size") + col("reach"), min_percent
            )
        )
        .select("shingle", "doc_id", "component", "size", "reach")
    )


def _merge_until_converged(
    postings: DataFrame,
    shingle_sets: DataFrame,
    components: DataFrame,
    min_percent: int,
    stage: Stage,
) -> DataFrame:
    """Merge components until no posting list from ``_build_prefix_index`` can yield a new match."""
    n_pivots = _INITIAL_PIVOTS
    while not postings.isEmpty():
        postings = stage(
            _prune_posting_lists(_with_component(postings, components), min_percent)
        )
        if postings.isEmpty():
            break
        pivots = stage(_select_pivots(postings, n_pivots, stage))
        pivot_sets = measured(
            stage(join_by_id(shingle_sets, pivots.select("doc_id"), "semi"))
        )
        pairs = _generate_pivot_pairs(postings, pivots, min_percent)
        edges = stage(
            _verify_candidate_pairs(pairs, shingle_sets, pivot_sets, min_percent)
        )
        if not edges.isEmpty():
            components = connected_components(components.union(edges), stage)
        postings = stage(join_by_id(postings, pivots, "anti", postings.columns))
        n_pivots = min(8 * n_pivots, _MAX_PIVOTS)
    return components


def _prune_posting_lists(postings: DataFrame, min_percent: int) -> DataFrame:
    """Drop single-component lists, and postings that cannot match even their list's smallest set."""
    shared_shingles = _aggregate_multi_value_keys(
        postings, "shingle", "component", F.min("size").alias("smallest")
    )
    can_match = _meets_jaccard_threshold(
        col("reach"), col("size") + col("smallest"), min_percent
    )
    return (
        lookup_join(postings, shared_shingles, ["shingle"], "inner")
        .filter(can_match)
        .select(*postings.columns)
    )


def _select_pivots(postings: DataFrame, n_pivots: int, stage: Stage) -> DataFrame:
    """Select the entries of each posting list to verify next, preferring those likeliest to match.

    A pivot from the list's largest component is compared only with the minority components, and may
    merge many of them. A minority pivot is compared with the entire largest component, so minority
    entries take priority only if that resolves the list, or once ``_MAX_PIVOTS`` is reached.
    """
    component_counts = postings.groupBy("shingle", "component").count()
    minority_count = F.sum("count") - F.max("count")
    list_stats = component_counts.groupBy("shingle").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        ((minority_count <= n_pivots) | lit(n_pivots == _MAX_PIVOTS)).alias(
            "outsiders_first"
        ),
    )
    is_deferred = (col("component") == col("largest")) == col("outsiders_first")
    priority_window = Window.partitionBy("shingle").orderBy(
        is_deferred, col("size") / col("reach"), "doc_id"
    )
    return (
        measured_join(postings, stage(list_stats), ["shingle"], salt_by=["doc_id"])
        .withColumn("place", row_number().over(priority_window))
        .filter(col("place") <= n_pivots)
        .select(*postings.columns)
    )


def _generate_pivot_pairs(
    postings: DataFrame, pivots: DataFrame, min_percent: int
) -> DataFrame:
    renamed_pivots = pivots.select(
        "shingle",
        *alias_columns(
            other_id="doc_id",
            other_group="component",
            other_size="size",
            other_reach="reach",
        ),
    )
    total_size = col("size") + col("other_size")
    return (
        lookup_join(postings, renamed_pivots, ["shingle"], "inner")
        .filter(col("component") != col("other_group"))
        .filter(
            _meets_jaccard_threshold(
                least("reach", "other_reach"), total_size, min_percent
            )
        )
        .select("doc_id", "other_id")
        .distinct()
    )
