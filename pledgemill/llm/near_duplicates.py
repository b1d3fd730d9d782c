"""Cluster near-duplicate documents with min-max hash LSH, avoiding all-pairs bucket comparisons.

1. Documents with identical shingle sets are deduplicated to a single representative.
2. Representatives that agree on a band share a bucket and are compared only with its pivot.
3. If a bucket's non-pivot members are then in one component, no further edge in it can change the
   result. For the few unresolved buckets, a prefix filter finds all remaining edges exactly.

Every edge is verified on the full shingle sets. Buckets are never capped or collected in one task:
they are reduced by partial aggregation and joined with staged tables, so Spark can split skewed ones.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pledgemill.functions.text import unique_column_name
from pledgemill.llm.components import connected_components
from pledgemill.llm.expressions import with_struct_fields
from pledgemill.llm.minmax_hashing import SKETCH_SCHEMA, SimilaritySettings
from pledgemill.llm.workers import make_text_udf
from pledgemill.operators.joins import lookup_join
from pledgemill.sources import storage
from pledgemill.sources.scratch import create_scratch_folder, short_lived_scratch, stage

# Hashes are high-cardinality and incompressible, so skip dictionary encoding and compression.
_UNCOMPRESSED_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "compression": "none",
}


def find_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return one row per `doc_id`, with `n_shingles`, `component_id`, `kept` and `n_rows`.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. A text shorter than one
    shingle counts as a single shingle. `component_id` is the smallest id in the connected
    component, and only that document is marked `kept`. The similarity threshold is inclusive.

    Null, empty or blank texts have no shingles and never match. The `n_rows` rows that share an id
    count as one document; if their texts differ, the one with the smallest hash is used. Rows with
    a null id and all other columns are ignored. Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    output_path = storage.join_path(
        create_scratch_folder(spark, "near_duplicates"), "rows"
    )
    with short_lived_scratch():
        clusters = _cluster_documents(docs, similarity)
        clusters.write.parquet(output_path)
    return storage.read_parquet(spark, clusters.schema, output_path)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one unchanged row per `find_near_duplicates` cluster, plus all rows with a null id."""
    clusters = find_near_duplicates(docs, similarity)
    duplicate_ids = clusters.filter("NOT kept OR n_rows > 1").select("doc_id")
    unique_docs = lookup_join(docs, duplicate_ids, ["doc_id"], "left_anti")
    repeated_ids = clusters.filter("kept AND n_rows > 1").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    rank_col = unique_column_name("_place", docs)
    dedup_window = Window.partitionBy("doc_id").orderBy(
        F.xxhash64("text"), F.to_json(F.struct("*"))
    )
    repeated_rows = lookup_join(docs, repeated_ids, ["doc_id"], "left_semi")
    first_rows = repeated_rows.withColumn(
        rank_col, F.row_number().over(dedup_window)
    ).filter(F.col(rank_col) == 1)
    return unique_docs.union(first_rows.drop(rank_col))


def _cluster_documents(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"), "text"
    )
    texts = texts.filter(F.col("id").isNotNull())
    sketch_udf = make_text_udf(spark, similarity.sketch, SKETCH_SCHEMA)
    sketches = stage(
        with_struct_fields(texts, sketch_udf(F.col("text"))).drop("text"),
        "sketches",
        _UNCOMPRESSED_PARQUET_OPTIONS,
    )

    canonical_version = F.min(F.struct("version", "digest", "n_shingles")).alias(
        "standing"
    )
    documents = sketches.groupBy("id").agg(
        canonical_version, F.count("*").alias("n_rows")
    )
    documents = stage(documents.select("id", "standing.*", "n_rows"), "documents")
    representatives = stage(
        documents.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.min_by("version", "id").alias("version")),
        "originals",
    )

    members = _find_shared_buckets(_select_original_sketches(representatives, sketches))
    candidate_keys = representatives.join(members.select("id").distinct(), "id").select(
        "id", "version"
    )
    candidates = lookup_join(
        texts, stage(candidate_keys, "wanted"), ["id", "version"], "left_semi"
    )
    shingles_udf = make_text_udf(spark, similarity.spell_out, "shingles array<bigint>")
    sets = with_struct_fields(
        candidates.select("id", "text").distinct(), shingles_udf(F.col("text"))
    )
    components = _find_components(
        members,
        stage(sets.drop("text"), "sets", _UNCOMPRESSED_PARQUET_OPTIONS),
        similarity.percent,
    )

    components_by_digest = _with_component(representatives, components).select(
        "digest", "component"
    )
    component_id = F.coalesce("component", "id")
    return documents.join(components_by_digest, "digest", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
        "n_rows",
    )


def _select_original_sketches(
    representatives: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Return one sketch per representative document."""
    distinct_sketches = sketches.select("id", "version", "buckets").dropDuplicates(
        ["id", "version"]
    )
    return distinct_sketches.join(representatives, ["id", "version"], "left_semi")


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return `bucket`, `id` and bucket size (`count`) for buckets with more than one member."""
    postings = sketches.select("id", F.explode("buckets").alias("bucket"))
    shared_buckets = stage(
        postings.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    return stage(postings.join(shared_buckets, "bucket"), "members")


def _find_components(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the connected components formed by all matching pairs within the buckets."""
    non_pivots = _with_pivots(members)
    pairs = non_pivots.groupBy("id").agg(
        F.sort_array(F.collect_set("pivot"), False).alias("pivots")
    )
    pairs = stage(
        pairs.select("id", F.posexplode("pivots.id").alias("choice", "other")), "pairs"
    )

    # Most members of a large cluster match the same top pivot and can skip their other comparisons.
    edges = _confirm(pairs.filter("choice = 0"), sets, percent)
    remaining_pairs = _with_component(
        pairs.filter("choice > 0"), edges.toDF("id", "component")
    )
    remaining_pairs = remaining_pairs.join(
        edges.toDF("other", "other_component"), "other", "left"
    )
    cross_component_pairs = remaining_pairs.filter(
        F.col("component") != F.coalesce("other_component", "other")
    )
    components = connected_components(
        edges.union(_confirm(cross_component_pairs, sets, percent))
    )

    unresolved = _find_unresolved_members(
        _with_component(non_pivots.select("bucket", "id"), components)
    )
    if unresolved.isEmpty():
        return components
    edges = _confirm(
        _prefix_filter_pairs(sets.join(unresolved, "id"), percent), sets, percent
    )
    return (
        components if edges.isEmpty() else connected_components(components.union(edges))
    )


def _with_pivots(members: DataFrame) -> DataFrame:
    """Return the non-pivot members with their bucket's `pivot`, a struct of `reach` and `id`.

    The pivot is the member with the most collisions across all its buckets (`reach`). It is the
    most typical text in its cluster and therefore the most likely to match the others.
    """
    total_bucket_size = F.sum("count").over(Window.partitionBy("id"))
    pivots = (
        members.withColumn("reach", total_bucket_size)
        .groupBy("bucket")
        .agg(F.max(F.struct("reach", "id")).alias("pivot"))
    )
    return members.join(stage(pivots, "pivots"), "bucket").filter("id <> pivot.id")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "id", "left")
    return joined.withColumn("component", F.coalesce("component", "id"))


def _find_unresolved_members(non_pivots: DataFrame) -> DataFrame:
    """Return the `id` and `component` of members whose bucket spans multiple components."""
    non_pivots = stage(non_pivots, "followers")
    spans_components = (F.min("component") < F.max("component")).alias("is_open")
    unresolved_buckets = stage(
        non_pivots.groupBy("bucket").agg(spans_components).filter("is_open"),
        "open_buckets",
    )
    return stage(
        non_pivots.join(unresolved_buckets, "bucket")
        .select("id", "component")
        .distinct(),
        "open",
    )


def _prefix_filter_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Return all cross-component pairs that could meet the similarity threshold.

    Shingles are ordered from rare to common. The overlap of two sets is bounded by the number of
    shingles each has left (`room`), counting from the first one they share. Only rare shingles
    give a high enough bound, so a passage common to thousands of texts generates no candidate
    pairs (Xiao et al., 2008).
    """
    shingles = sets.select(
        "id", "component", F.size("shingles").cast("bigint").alias("size"), "shingles"
    ).select("id", "component", "size", F.explode("shingles").alias("shingle"))
    spans_components = (F.min("component") < F.max("component")).alias("bridges")
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("n"), spans_components)
        .filter("n > 1")
    )
    max_overlap = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("n"), "shingle")
    )
    prefixes = stage(
        shingles.join(stage(shared_shingles, "shingles"), "shingle")
        .withColumn("room", max_overlap.cast("bigint"))
        .filter(F.col("bridges") & (100 * F.col("room") >= percent * F.col("size")))
        .select("shingle", "id", "component", "size", "room"),
        "prefixes",
    )

    def meets_threshold(overlap, size_col, other_size_col):
        return (100 + percent) * overlap >= percent * (
            F.col(size_col) + F.col(other_size_col)
        )

    # The smaller set of a pair needs at least the overlap required to match a set of equal size.
    smaller_prefixes = prefixes.filter(meets_threshold(F.col("room"), "size", "size"))
    smaller_prefixes = smaller_prefixes.toDF(
        "shingle", "other", "other_component", "other_size", "other_room"
    )
    # Join through the components first to avoid generating pairs within a component.
    shingle_components = stage(
        smaller_prefixes.select("shingle", "other_component").distinct(), "sides"
    )
    return (
        prefixes.join(shingle_components, "shingle")
        .filter("component <> other_component")
        .join(smaller_prefixes, ["shingle", "other_component"])
        .filter("other_size < size OR other_size = size AND other < id")
        .filter(meets_threshold(F.least("room", "other_room"), "size", "other_size"))
        .select("id", "other")
        .distinct()
    )


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the (`id`, `other`) pairs whose exact Jaccard similarity meets the threshold."""
    paired_sets = (
        pairs.select("id", "other")
        .join(sets.toDF("other", "theirs"), "other")
        .join(sets, "id")
    )
    overlap = F.size(F.array_intersect("shingles", "theirs")).cast("bigint")
    total_size = F.size("shingles").cast("bigint") + F.size("theirs")
    matches = paired_sets.filter((100 + percent) * overlap >= percent * total_size)
    return stage(matches.select("id", "other"), "links")
