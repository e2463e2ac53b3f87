"""Near-duplicate detection with an exact Jaccard join: the grouped prefix join of Bouros, Ge and Mamoulis (2012).

Sets with the same size and prefix form one group. Pairs of groups that share a prefix shingle are filtered by their
sizes and that shingle's positions, then expanded to member pairs, which are verified on their full sets.

A million near duplicates would still produce a million squared pairs, nearly all redundant for connectivity, so the
join runs in passes. The first pass compares each member only with the representatives of its own group and of a few
others. Later passes compare a growing sample of the pairs that aren't connected yet, until one pass covers them all.
No edge between different components is missed.
"""

import uuid
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardsight.llm.components import connected_components
from wardsight.llm.shingle_sets import SimilarityConfig, build_shingle_sets
from wardsight.llm.staging import StageStore, staging
from wardsight.sources.workspace import materialize

# Groups that share a shingle are compared in tiles with about this many groups per side.
TILE_GROUPS = 1000
# The maximum partners per group in the first pass, and the growth factor of pairs per posting in each later pass.
FIRST_PARTNERS = 8
PASS_GROWTH = 64


def _prefix() -> Column:
    return F.slice("shared", 1, F.col("prefix_size")).alias("prefix")


def _build_postings(groups: DataFrame, percent: int) -> DataFrame:
    """Return one row per prefix ``shingle``. ``reach`` bounds a similar set's size if this is their first overlap."""
    suffix_size = F.expr(f"(size * {percent} + 99) div 100 - 1")
    exploded = groups.select(
        "*", F.posexplode(F.reverse("prefix")).alias("later", "shingle")
    )
    with_remaining = exploded.withColumn("remaining", suffix_size + F.col("later") + 1)
    max_match_size = F.expr(f"remaining * {100 + percent} div {percent} - size")
    return with_remaining.select(
        *groups.drop("prefix").columns, "shingle", max_match_size.alias("reach")
    )


def _passes_size_and_position_filter(other_col: str) -> Column:
    """Check the size and position filter between a posting and the one in the struct column ``other_col``."""
    return (F.col("size") <= F.col(f"{other_col}.reach")) & (
        F.col(f"{other_col}.size") <= F.col("reach")
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the ``left`` and ``right`` id pairs whose sets meet the Jaccard threshold."""
    for side in ("left", "right"):
        pairs = pairs.join(
            sets.select("doc_id", "size", "shared").toDF(
                side, f"{side}_size", f"{side}_shared"
            ),
            side,
        )
    overlap = F.size(F.array_intersect("left_shared", "right_shared")).cast("long")
    is_similar = (100 + percent) * overlap >= percent * (
        F.col("left_size") + F.col("right_size")
    )
    return pairs.filter(is_similar).select("left", "right")


def _initial_candidate_pairs(
    stages: StageStore, groups: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    """Pair each member with a sample of its shingles' leaders: the group with the most slack and a random one."""
    postings = _build_postings(groups, percent)
    ranks = (F.col("size") - F.col("reach"), F.xxhash64("shingle", "group"))
    leaders = F.array(
        *(
            F.min(F.struct(rank.alias("rank"), "group", "size", "reach"))
            for rank in ranks
        )
    )
    shingle_leaders = postings.groupBy("shingle").agg(
        leaders.alias("leaders"), F.count("*").alias("groups")
    )
    sample_window = Window.partitionBy("group").orderBy(F.xxhash64("group", "partner"))
    partners = stages.store(
        postings.join(
            stages.store(shingle_leaders.filter(F.col("groups") > 1)), "shingle"
        )
        .withColumn("leader", F.explode("leaders"))
        .filter(
            (F.col("group") != F.col("leader.group"))
            & _passes_size_and_position_filter("leader")
        )
        .select("group", F.col("leader.group").alias("partner"))
        .distinct()
        .withColumn("turn", F.row_number().over(sample_window))
        .filter(F.col("turn") <= FIRST_PARTNERS)
    )
    pair_cols = F.greatest("doc_id", "partner").alias("left"), F.least(
        "doc_id", "partner"
    ).alias("right")
    return members.join(partners, "group").select(*pair_cols).distinct()


def _cross_component_pairs(
    stages: StageStore,
    groups: DataFrame,
    members: DataFrame,
    percent: int,
    pair_budget: int,
) -> tuple[DataFrame, bool]:
    """Return cross-component member pairs whose groups pass the filters, and whether the result is exhaustive.

    Each pair includes at least one posting outside the shingle's most common component (counted in ``strays``).
    These are joined to a sample of its postings, sized to give one tile of pairs or ``pair_budget`` pairs per
    posting, whichever is larger.
    """
    postings = stages.store(
        _build_postings(
            groups.join(members.select("group", "component").distinct(), "group"),
            percent,
        )
    )
    stride = F.ceil(
        F.col("strays")
        / F.greatest(F.lit(pair_budget), TILE_GROUPS**2 / F.col("postings"))
    )
    shingle_stats, is_sampled = stages.measure(
        postings.groupBy("shingle", "component")
        .agg(
            F.count("*").alias("postings"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        .groupBy("shingle")
        .agg(
            F.max_by("component", "postings").alias("commonest"),
            F.struct(F.min("size").alias("size"), F.max("reach").alias("reach")).alias(
                "easiest"
            ),
            (F.sum("postings") - F.max("postings")).alias("strays"),
            F.sum("postings").alias("postings"),
        )
        .filter(F.col("strays") > 0),
        stride > 1,
    )
    grid = {
        "rows": F.ceil(F.col("strays") / TILE_GROUPS),
        "columns": F.ceil(F.col("postings") / stride / TILE_GROUPS),
    }
    candidates = (
        postings.join(shingle_stats, "shingle")
        .filter(_passes_size_and_position_filter("easiest"))
        .withColumns(grid)
    )
    sampled = candidates.filter(
        F.pmod(F.xxhash64("shingle", "group", "component"), stride) == 0
    )

    def assign_tiles(df: DataFrame, salt_col: str, replicate_col: str) -> DataFrame:
        salted = df.withColumn(
            salt_col, F.pmod(F.xxhash64("group", "component"), F.col(salt_col))
        )
        return salted.withColumn(
            replicate_col, F.explode(F.sequence(F.lit(0), F.col(replicate_col) - 1))
        )

    tile_keys = ["shingle", "rows", "columns"]
    minority_postings = assign_tiles(
        candidates.filter(F.col("component") != F.col("commonest")), "rows", "columns"
    )
    others = assign_tiles(sampled, "columns", "rows").select(
        *tile_keys, F.struct(*postings.columns).alias("other")
    )
    is_canonical = (F.col("other.component") == F.col("commonest")) | (
        F.col("other.component") < F.col("component")
    )
    group_pairs = (
        minority_postings.join(others, tile_keys)
        .filter(is_canonical & _passes_size_and_position_filter("other"))
        .select("group", "component", "other.group", "other.component")
        .toDF("left_group", "left_component", "right_group", "right_component")
    )
    pairs = stages.store(group_pairs.distinct())
    for side in ("left", "right"):
        join_keys = [f"{side}_group", f"{side}_component"]
        pairs = pairs.join(
            members.select("group", "component", "doc_id").toDF(*join_keys, side),
            join_keys,
        )
    return pairs.select("left", "right"), not is_sampled


def _find_components(
    stages: StageStore, shingled: DataFrame, percent: int
) -> DataFrame:
    candidates = shingled.filter(
        (F.col("prefix_size") > 0) & F.col("doc_id").isNotNull()
    )
    # Deduplicate identical sets so that only the smallest id of each takes part in the join.
    sets = stages.store(
        candidates.groupBy("digest", "size", "prefix_size").agg(
            F.min("doc_id").alias("doc_id"), F.first("shared").alias("shared")
        )
    )
    min_ids = sets.select("digest", F.col("doc_id").alias("first"))
    exact_pairs = (
        candidates.join(min_ids, "digest")
        .select("doc_id", "first")
        .filter(F.col("doc_id") != F.col("first"))
    )

    prefixes = sets.select("doc_id", "size", _prefix())
    groups = stages.store(
        prefixes.groupBy("size", "prefix").agg(F.min("doc_id").alias("group"))
    )
    members = stages.store(
        prefixes.join(groups, ["size", "prefix"]).select("doc_id", "group")
    )

    seed_pairs = _initial_candidate_pairs(stages, groups, members, percent).union(
        members.filter(F.col("doc_id") != F.col("group"))
    )
    components = connected_components(
        stages, _verify_pairs(seed_pairs, sets, percent).union(exact_pairs)
    )

    for pass_number in count(1):
        labelled = members.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        labelled = stages.store(
            labelled.withColumn("component", F.coalesce("component", "doc_id"))
        )
        pairs, is_exhaustive = _cross_component_pairs(
            stages, groups, labelled, percent, PASS_GROWTH**pass_number
        )
        components = connected_components(
            stages, _verify_pairs(pairs, sets, percent).union(components)
        )
        if is_exhaustive:
            return components


def near_duplicate_components(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    The full text is split on ASCII whitespace, with A to Z lowercased. A text with fewer words than a shingle counts
    as one shingle. A null or blank text has no shingles and matches nothing. A row with a null id also matches
    nothing and gets a null component. Rows with the same id are treated as one document with the matches of all its
    texts, and each row is returned. The similarity threshold is inclusive. Other columns are dropped.
    """
    with staging(documents.sparkSession) as stages:
        shingled = build_shingle_sets(stages, documents, similarity)
        components = _find_components(
            stages, shingled, similarity.percent
        ).withColumnRenamed("node", "doc_id")
        component_id = F.coalesce("component", "doc_id").alias("component_id")
        labelled = shingled.join(components, "doc_id", "left")
        return materialize(
            labelled.select("doc_id", F.col("size").alias("n_shingles"), component_id)
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each component, with all its columns.

    Rows that share that id are deduplicated by text, as are rows with a null id. Null ids are partitioned by a hash
    of the text, so that a source without ids doesn't skew a single task.
    """
    components = near_duplicate_components(documents, similarity)
    duplicates = components.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    join_key, duplicate_key = (
        f"{name}_{uuid.uuid4().hex}" for name in ("route", "duplicate")
    )
    is_duplicate = (F.col(join_key) == F.col(duplicate_key)) & F.col(
        "doc_id"
    ).isNotNull()
    return (
        documents.withColumn(join_key, F.coalesce("doc_id", F.xxhash64("text")))
        .join(duplicates.toDF(duplicate_key).hint("merge"), is_duplicate, "anti")
        .dropDuplicates([join_key, "doc_id", "text"])
        .drop(join_key)
    )
