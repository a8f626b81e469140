"""Near-duplicate detection using MinHash LSH buckets and star graphs of candidate edges.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
2. Within each LSH bucket, nodes are compared only with the bucket's centre. A bucket of ``n``
   nodes yields ``n - 1`` candidate pairs, each verified against the full shingle sets.
3. A star misses an edge between two spokes unless both are linked to the centre. Where a bucket's
   spokes end up in different components, an exact upper bound on each spoke's overlap with other
   components identifies those that need a star of their own.
4. These additional stars are built in rounds, a few per bucket at a time. Components are merged
   between rounds, so spokes reached by earlier stars never become centres themselves.

Per-bucket and per-shingle aggregates are materialized before being joined back, which lets Spark
split the skewed keys of that join.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.minhash import MinHash
from fleetlake.operators.graphs import connected_components
from fleetlake.scratch import materialize

# Approximate number of additional stars per bucket in the first round, and its growth per round.
_INITIAL_STARS = 16
_STAR_GROWTH_FACTOR = 4
# Buckets are salted into tiles of about this many members, with centres replicated to every tile.
_MEMBERS_PER_TILE = 128

_PARITY_COLUMNS = [f"parity_{word}" for word in range(8)]


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), similarity: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Documents are linked if the Jaccard similarity of their shingle sets is at least
    ``similarity``. Each connected component is identified by its minimum id, and that document is
    kept. A text shorter than a shingle counts as one shingle; a null or wordless text has none
    and is never linked.

    Duplicate rows get the same result, and texts that share an id are linked as one document. A
    row with a null id joins the component of a document with an identical shingle set; if there is
    none, it is kept with a null component. Long texts are not truncated, other columns are
    ignored, and empty input returns no rows.
    """
    threshold = Fraction(similarity).limit_denominator(10_000)
    sketches = materialize(
        documents.select(
            "doc_id", minhash.sketch(F.col("text")).alias("sketch")
        ).select("doc_id", "sketch.*")
    )
    nodes = materialize(
        sketches.filter((F.col("size") > 0) & F.col("doc_id").isNotNull())
        .groupBy("fingerprint", "size")
        .agg(
            F.min("doc_id").cast("bigint").alias("node"),
            F.first("buckets").alias("buckets"),
        )
    )
    spokes, candidate_nodes = _build_bucket_stars(
        nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    )
    sets = materialize(
        documents.select(F.col("doc_id").cast("bigint").alias("node"), "text")
        .join(candidate_nodes.hint("shuffle_hash"), "node", "semi")
        .distinct()
        .select("node", minhash.shingles(F.col("text")).alias("shingles"))
    )

    edges = spokes.select(
        F.col("centre").alias("source"), F.col("node").alias("target")
    )
    components = materialize(connected_components(_confirm(edges, sets, threshold)))
    candidate_spokes = _prune_spokes(spokes, components, sets, threshold)
    components = _merge_remaining_components(
        candidate_spokes, components, sets, threshold
    )

    groups = materialize(
        _with_component(nodes, components).select("fingerprint", "component")
    )
    component = F.coalesce("component", "doc_id")
    return sketches.join(groups, "fingerprint", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), similarity: float = 0.8
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, with all their columns.

    Rows with the same id and text are deduplicated. Rows with a null id cannot be identified as
    duplicates of another document, so one is kept per distinct text.
    """
    dedup_results = find_near_duplicates(documents, minhash, similarity)
    should_keep = F.col("kept") | F.col("doc_id").isNull()
    dropped_or_repeated_ids = materialize(
        dedup_results.groupBy("doc_id")
        .agg(F.bool_or(should_keep).alias("kept"), F.count("*").alias("rows"))
        .filter(~F.col("kept") | (F.col("rows") > 1))
    )
    rows = documents.select(F.struct("*").alias("row"))
    same_id = F.col("row.doc_id").eqNullSafe(F.col("doc_id"))
    retained_rows = rows.join(
        dropped_or_repeated_ids.hint("shuffle_hash"), same_id, "anti"
    )
    repeated_ids = dropped_or_repeated_ids.filter("kept")
    if not repeated_ids.isEmpty():
        deduplicated = (
            rows.join(repeated_ids, same_id, "semi")
            .groupBy("row.doc_id", F.sha2("row.text", 256))
            .agg(F.first("row").alias("row"))
        )
        retained_rows = retained_rows.unionByName(deduplicated.select("row"))
    return retained_rows.select("row.*")


def _build_bucket_stars(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spokes of multi-node buckets with their ``centre``, and all nodes in such buckets.

    The centre is the member with the most collisions across all bands. Among edited copies, that
    is the one closest to the original, and so the most likely to be linked to the others.
    """
    shared_buckets = materialize(
        members.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    members = materialize(members.join(shared_buckets, "bucket"))
    collision_counts = materialize(
        members.groupBy("node").agg(F.sum("count").alias("reach"))
    )
    centres = materialize(
        members.join(collision_counts, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("reach", "node"))["node"].alias("centre"))
    )
    spokes = (
        members.drop("count")
        .join(centres, "bucket")
        .filter(F.col("node") != F.col("centre"))
    )
    return materialize(spokes), collision_counts.select("node")


def _confirm(edges: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """Return the edges whose full shingle sets meet the Jaccard threshold ``least``.

    The centre's set is joined last. By then its edges already carry the target sets, so Spark sees
    the true size of a skewed centre's partition and splits it accordingly.
    """
    pairs = (
        edges.distinct()
        .join(sets.toDF("target", "theirs"), "target")
        .join(sets.toDF("source", "ours"), "source")
    )
    overlap = F.size(F.array_intersect("ours", "theirs"))
    is_similar = _meets_jaccard_threshold(
        overlap, F.size("ours") + F.size("theirs"), least
    )
    return pairs.filter(is_similar).select("source", "target")


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, least: Fraction
) -> Column:
    """Check whether two sets sharing ``overlap`` elements meet the Jaccard threshold ``least``."""
    overlap = overlap.cast("bigint")
    return overlap * least.denominator >= (size_sum - overlap) * least.numerator


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``node``. An isolated node is its own component."""
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _prune_spokes(
    spokes: DataFrame, components: DataFrame, sets: DataFrame, least: Fraction
) -> DataFrame:
    """Return the spokes that could link to another component, pruning only by exact bounds."""
    labelled_spokes = materialize(_with_component(spokes.drop("centre"), components))
    mixed_buckets = materialize(
        labelled_spokes.groupBy("bucket")
        .agg(_has_multiple_components().alias("mixed"), F.min("size").alias("smallest"))
        .filter("mixed")
    )
    candidates = materialize(
        labelled_spokes.join(mixed_buckets, "bucket").drop("mixed")
    )
    shingle_stats = _summarize_shared_shingles(
        candidates.select("node", "component").distinct().join(sets, "node")
    )
    shared, size = F.col("shared"), F.col("size")
    return candidates.join(shingle_stats, ["node", "size"]).filter(
        _meets_jaccard_threshold(shared, size + F.greatest("smallest", shared), least)
    )


def _merge_remaining_components(
    members: DataFrame, components: DataFrame, sets: DataFrame, least: Fraction
) -> DataFrame:
    """Merge components until no two ``members`` of a bucket can link different components.

    A centre is removed once it has been compared with its whole bucket. Iteration stops when no
    member is waiting to become a centre.
    """
    n_stars = _INITIAL_STARS
    while True:
        members = _assign_centres(materialize(members), n_stars)
        n_centres, n_pending = members.agg(
            F.count_if("is_centre"), F.count_if("waits")
        ).first()
        if not n_centres:
            return components
        new_edges = materialize(
            _confirm(_build_candidate_edges(members, least), sets, least)
        )
        if not new_edges.isEmpty():
            existing_edges = components.selectExpr(
                "component AS source", "node AS target"
            )
            components = materialize(
                connected_components(existing_edges.unionByName(new_edges))
            )
        if not n_pending:
            return components
        remaining = members.filter(~F.col("is_centre")).drop(
            "component", "is_centre", "waits", "tiles"
        )
        members = _with_component(remaining, components)
        n_stars = n_stars * _STAR_GROWTH_FACTOR


def _assign_centres(members: DataFrame, n_stars: int) -> DataFrame:
    """Return the members of multi-component buckets, marking about ``n_stars`` centres in each.

    Every missing edge has an endpoint outside its bucket's largest component, so centres are
    sampled from those members and the unsampled ones are flagged ``waits``. If the next round
    would select them all anyway, they are all selected now.
    """
    n_eligible = F.col("outsiders")
    bucket_stats = materialize(
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            F.sum("count").alias("seats"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter(n_eligible > 0)
    )
    sample_size = F.when(
        n_eligible <= n_stars * _STAR_GROWTH_FACTOR, n_eligible
    ).otherwise(n_stars)
    # A node has the same sample key in all its buckets, so they mostly generate the same edges.
    sample_key = F.pmod(F.xxhash64("node", F.lit(n_stars)), F.lit(2**40)) / 2**40
    is_eligible = F.col("component") != F.col("largest")
    is_sampled = sample_key < sample_size / n_eligible
    return materialize(
        members.join(bucket_stats, "bucket").select(
            *members.columns,
            (is_eligible & is_sampled).alias("is_centre"),
            (is_eligible & ~is_sampled).alias("waits"),
            F.ceil(F.col("seats") / _MEMBERS_PER_TILE).alias("tiles"),
        )
    )


def _build_candidate_edges(members: DataFrame, least: Fraction) -> DataFrame:
    """Pair each centre with the bucket members in other components that pass the parity filter."""
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile")
    member_tile = F.pmod(F.xxhash64("node"), F.col("tiles")).alias("tile")
    member = F.struct(
        "node", "component", "is_centre", "size", "shared", *_PARITY_COLUMNS
    )
    centres = members.filter("is_centre").select(
        "bucket", all_tiles, member.alias("ours")
    )
    salted_members = members.select("bucket", member_tile, member.alias("theirs"))
    # Tiles are small but compute-heavy, so fix the partition count to stop AQE coalescing them.
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    source, target = F.col("ours"), F.col("theirs")
    hamming_distance = sum(
        F.bit_count(source[word].bitwiseXOR(target[word])) for word in _PARITY_COLUMNS
    )
    max_overlap = F.least(
        source["shared"],
        target["shared"],
        F.floor((source["shared"] + target["shared"] - hamming_distance) / 2),
    )
    return (
        salted_members.repartition(n_partitions, "bucket", "tile")
        .join(centres.repartition(n_partitions, "bucket", "tile"), ["bucket", "tile"])
        .filter(source["component"] != target["component"])
        .filter(~target["is_centre"] | (source["node"] < target["node"]))
        .filter(
            _meets_jaccard_threshold(
                max_overlap, source["size"] + target["size"], least
            )
        )
        .select(source["node"].alias("source"), target["node"].alias("target"))
    )


def _summarize_shared_shingles(members: DataFrame) -> DataFrame:
    """Count each set's shingles ``shared`` with other components and compute their parity bits.

    Only these shingles can contribute to a new edge, which rules out the many documents that have
    only boilerplate in common. Each shared shingle flips one of 512 parity bits, so the Hamming
    distance is a lower bound on the number of shingles in which two sets differ.
    """
    shingles = materialize(members).select(
        "node",
        "component",
        F.size("shingles").alias("size"),
        F.xxhash64("shingles").alias("version"),
        "shingles",
    )
    shingles = shingles.withColumn("shingle", F.explode("shingles")).drop("shingles")
    shared_shingles = materialize(
        shingles.groupBy("shingle")
        .agg(_has_multiple_components().alias("mixed"))
        .filter("mixed")
    )
    word_index = F.expr("shiftright(shingle, 6) & 7")
    bit = F.expr("shiftleft(1L, int(shingle & 63))")
    parities = [
        F.bit_xor(F.when(word_index == i, bit).otherwise(0)).alias(name)
        for i, name in enumerate(_PARITY_COLUMNS)
    ]
    return (
        shingles.join(shared_shingles, "shingle", "semi")
        .groupBy("node", "size", "version")
        .agg(F.count("*").alias("shared"), *parities)
    )


def _has_multiple_components() -> Column:
    return F.min("component") != F.max("component")
