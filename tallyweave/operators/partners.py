"""Exact top-k partners per member by shared groups, without materializing all pairs.

For *small* groups, the member list is sent to every member of the group. Each member aggregates
its lists and keeps the top candidates, so the work is bounded by a constant multiple of the input.

For *large* groups (flagged by the ``long`` column), members with the same *profile*, the set of
large groups they belong to, are interchangeable. Large groups are therefore compared at profile
level, and only the top-ranked members of each profile become candidates. A lower-ranked member can
only outscore them through a small group, in which case the small-group path finds it. A group
containing every member collapses to a single profile and is almost free to process.

A group with many profiles is split into tiles, and each pair of tiles is scored as a matrix
product in one task. A pair of profiles is counted only in its smallest shared group, where its
shared weight is bounded by either profile's *tail*: the suffix sum of its group weights from that
group onward. Each profile is first scored against the top candidates in its groups to establish a
score threshold. Remaining tiles are pruned unless their upper bounds exceed that threshold, which
eliminates almost all tiles in the largest groups, where the suffix sums are smallest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.operators import stripes
from tallyweave.operators.joins import lookup
from tallyweave.operators.ranking import number_rows, top_k
from tallyweave.workspace import (
    run_with_metrics,
    get_shuffle_partitions,
    stage,
    without_estimated_broadcasts,
)

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(stripes)

LONG_GROUP = 1024
MAX_ENTRIES_PER_MEMBER = 2_000_000

_PAIR = ["member", "partner"]
# Largest per-group limit that Spark pushes down before the shuffle.
_MAX_LEADERS = 1000
_DEEPENING = 8
_BARRED = -(2**62)
_SHORT_SCORES = (
    "member LONG, profile LONG, partner LONG, partner_profile LONG, score LONG"
)


def top_partners(
    memberships: DataFrame,
    k: int,
    exclude: DataFrame | None = None,
    long_group: int = LONG_GROUP,
    strangers: bool = False,
) -> DataFrame:
    """Return ``member, partner, score, position`` for each member's top ``k`` partners.

    ``memberships`` has one row per ``group`` and ``member``, with an optional per-group ``weight``
    (default 1) and per-member ``prior``. Both must be non-negative integers.

    Candidates are the other members of a member's groups, or all other members if ``strangers`` is
    set. ``exclude`` holds distinct ``member, partner`` pairs to omit. The score is the total weight
    of the shared groups plus the partner's prior. Ties are broken by prior descending, then by
    partner ascending.
    """
    memberships, input_cols = (
        without_estimated_broadcasts(memberships),
        memberships.columns,
    )
    defaults = {"weight": F.lit(1), "prior": F.lit(0)}
    numeric_cols = {
        n: (F.col(n) if n in input_cols else value).cast("long")
        for n, value in defaults.items()
    }
    sized = _with_group_size(memberships.withColumns(numeric_cols))
    sized = stage(sized.withColumn("long", F.col("size") > long_group))
    members, has_large_groups, has_skew = _build_member_index(sized, exclude)
    indexed = lookup(
        sized.drop("prior").withColumnRenamed("member", "name"), members, ["name"]
    )
    if exclude is not None:
        exclude = without_estimated_broadcasts(exclude)
        exclude = stage(_decode_member_ids(exclude, members.select("name", "member")))

    attributes = [
        name
        for name, used in (
            ("prior", "prior" in input_cols),
            ("profile", has_large_groups),
        )
        if used
    ]
    partner_lists = _build_partner_lists(indexed.filter("NOT long"), attributes)
    if exclude is not None:
        partner_lists = partner_lists.unionByName(
            _build_exclusion_lists(exclude, members, attributes)
        )
    score_dfs = [_score_small_groups(partner_lists, attributes, k, has_skew)]
    if has_large_groups:
        profiles, metrics = run_with_metrics(
            stage, _build_profiles(indexed.filter("long")), count=F.count("*")
        )
        large_group_members = members.filter("profile > 0")
        get_top_profiles = partial(
            _top_candidate_profiles, profiles, metrics["count"], long_group
        )
        get_candidates = partial(
            _build_candidate_lists, get_top_profiles, large_group_members
        )
        score_dfs[0] = _add_large_group_weights(score_dfs[0], profiles)
        score_dfs += _expand_candidates(large_group_members, get_candidates, exclude, k)
    if strangers:
        score_dfs += _expand_candidates(
            members, partial(_top_members_by_prior, members), exclude, k
        )
    scores = reduce(DataFrame.union, (df.select(*_PAIR, "score") for df in score_dfs))
    if len(score_dfs) > 1:
        scores = scores.groupBy(*_PAIR).agg(F.max("score").alias("score"))
    return _decode_member_ids(
        _top_k_by_score(scores, k), members.select("member", "name")
    )


def _with_group_size(memberships: DataFrame) -> DataFrame:
    sizes = memberships.groupBy("group").agg(F.count("*").alias("size"))
    return lookup(memberships, sizes, ["group"])


def _build_member_index(
    memberships: DataFrame, exclude: DataFrame | None
) -> tuple[DataFrame, bool, bool]:
    """Return the member index and flags for whether any large groups or skewed members exist.

    The index has columns ``name, member, prior, profile, reach, busy``. ``member`` is a sequential
    ID in tie-break order. Profiles are distinguished by a 128-bit hash of their groups; ``profile``
    is the lowest member ID with that hash, or 0 for members with no large groups. ``reach`` is the
    total weight of the member's large groups. ``busy`` flags skewed members whose partner lists
    are too large for a single task.
    """
    if exclude is not None:
        exclusions = exclude.selectExpr("member", "1L AS size", "false AS long")
        memberships = memberships.unionByName(exclusions, allowMissingColumns=True)
    hash_exprs = ", ".join(
        f"bit_xor(xxhash64({seed}, group)) FILTER (WHERE long)" for seed in (1, 2)
    )
    members = memberships.groupBy(F.col("member").alias("name")).agg(
        F.expr("max(prior) AS prior"),
        F.expr("sum(if(long, weight, 0)) AS reach"),
        F.expr(f"sum(if(long, 0, size)) > {MAX_ENTRIES_PER_MEMBER} AS busy"),
        F.expr(f"if(bool_or(long), struct({hash_exprs}), NULL) AS hash"),
    )
    members, metrics = run_with_metrics(
        stage, members, long=F.count("hash"), busy=F.count_if("busy")
    )
    members = number_rows(members, [F.desc("prior"), "name"], "member")
    if metrics["long"]:
        profiles = (
            members.dropna().groupBy("hash").agg(F.min("member").alias("profile"))
        )
        members = stage(lookup(members, profiles, ["hash"]).fillna({"profile": 0}))
    else:
        members = members.selectExpr("*", "0L AS profile")
    return members.drop("hash"), metrics["long"] > 0, metrics["busy"] > 0


def _decode_member_ids(pairs: DataFrame, id_mapping: DataFrame) -> DataFrame:
    for id_col in _PAIR:
        joined = lookup(pairs, id_mapping.toDF("old", "new"), {id_col: "old"}, "inner")
        pairs = joined.withColumn(id_col, F.col("new")).drop("new")
    return pairs


def _top_k_by_score(scores: DataFrame, k: int, owner: str = "member") -> DataFrame:
    return top_k(scores, [F.desc("score"), "partner"], k, [owner])


def _repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition compute-heavy rows explicitly, since Spark would otherwise coalesce by size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _build_partner_lists(
    memberships: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per membership with the group's other members and their ``attributes``."""
    columns = {"partners": "member", **{f"{name}s": name for name in attributes}}
    partner_exprs = [
        f"concat(slice({name}, 1, place), slice({name}, place + 2, size({name}))) AS {name}"
        for name in columns
    ]
    return (
        _repartition_for_compute(memberships.filter("size > 1"), "group")
        .groupBy("group", "weight")
        .agg(
            F.collect_list(
                F.struct("member", "profile", "reach", "busy", "prior")
            ).alias("list")
        )
        .withColumns({name: F.col(f"list.{field}") for name, field in columns.items()})
        .selectExpr("*", "posexplode(list) AS (place, own)")
        .selectExpr(
            "own.member",
            "own.profile",
            "own.reach",
            "own.busy",
            "weight",
            *partner_exprs,
        )
    )


def _build_exclusion_lists(
    exclude: DataFrame, members: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return a single-partner list per excluded pair, weighted to force a negative score."""
    return lookup(exclude, members, ["member"]).selectExpr(
        "member",
        "profile",
        "reach",
        "busy",
        f"{_BARRED}L AS weight",
        "array(partner) AS partners",
        *(f"array(0L) AS {name}s" for name in attributes),
    )


def _score_small_groups(
    partner_lists: DataFrame, attributes: Sequence[str], k: int, has_skew: bool
) -> DataFrame:
    """Compute small-group scores for every partner that could rank in a member's top ``k``.

    Each member's lists are aggregated in one task, except for skewed (``busy``) members, whose
    aggregation is distributed across tasks.
    """
    sorted_lists = _repartition_for_compute(
        partner_lists.filter("NOT busy"), "member"
    ).sortWithinPartitions("member")
    scores = sorted_lists.mapInArrow(partial(stripes.best_of_lists, k=k), _SHORT_SCORES)
    if not has_skew:
        return scores
    prior, profile = (
        f"{name}s[place]" if name in attributes else "0"
        for name in ("prior", "profile")
    )
    skewed_scores = (
        partner_lists.filter("busy")
        .selectExpr("*", "posexplode(partners) AS (place, partner)")
        .groupBy("member", "profile", "partner")
        .agg(F.expr(f"max({profile})"), F.expr(f"sum(weight) + max({prior}) AS score"))
    )
    return scores.union(skewed_scores.filter("score >= 0"))


def _build_profiles(long: DataFrame) -> DataFrame:
    """Return each ``profile`` with its first member's ``prior``, ``groups`` and ``weights``.

    Groups are numbered in ascending order of size.
    """
    groups = long["size", "group"].distinct()
    group_ids = number_rows(groups, groups.columns, "number").drop("size")
    sorted_groups = F.sort_array(F.collect_list(F.struct("number", "weight")))
    return (
        lookup(long.filter("member = profile"), group_ids, ["group"])
        .groupBy("profile", "prior")
        .agg(
            sorted_groups["number"].alias("groups"),
            sorted_groups["weight"].alias("weights"),
        )
    )


def _add_large_group_weights(scores: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the total weight of each pair's shared large groups to its score."""
    partner_groups = profiles.selectExpr("profile", "groups AS theirs")
    joined = lookup(
        lookup(scores, profiles, ["profile"]),
        partner_groups,
        {"partner_profile": "profile"},
    )
    shared_weight = """aggregate(array_intersect(groups, theirs), 0L,
        (total, each) -> total + element_at(weights, int(array_position(groups, each))))"""
    return joined.selectExpr(*_PAIR, f"score + coalesce({shared_weight}, 0) AS score")


def _top_candidate_profiles(
    profiles: DataFrame, count: int, tile_size: int, owners: DataFrame, depth: int
) -> DataFrame:
    """Return the top ``depth`` of all ``count`` profiles for each profile in ``owners``."""
    suffix_sum = "aggregate(slice(entry.weights, place + 1, size(entry.weights)), 0L, (a, b) -> a + b)"
    entries = profiles.selectExpr(
        "struct(*) AS entry", "posexplode(groups) AS (place, group)"
    )
    entries = entries.selectExpr(
        "group", "entry", "entry.profile", f"{suffix_sum} AS tail"
    )
    candidates = entries.withColumns(
        {
            "lift": _ranking_key("entry.prior", "profile"),
            "top": _ranking_key("tail + entry.prior", "profile"),
        }
    )
    num_seeds = min(tile_size, _MAX_LEADERS)
    seeds = top_k(candidates, [F.desc("top")], num_seeds, ["group"])
    queries = entries.join(owners, "profile", "left_semi")
    query_tiles = _with_group_size(queries).groupBy(
        "group", F.expr(f"pmod(hash(profile), ceil(size / {tile_size})) AS tile")
    )
    seed_tiles = seeds.groupBy("group").agg(_collect_sorted_entries("others"))
    scores = _scored(
        lookup(
            query_tiles.agg(_collect_sorted_entries("owners")), seed_tiles, ["group"]
        ),
        depth,
    )
    if count <= num_seeds:
        return _top_k_by_score(scores, depth, "profile")

    scores = stage(_top_k_by_score(scores, depth, "profile"))
    thresholds = scores.filter(F.col("position") == depth).select(
        "profile", _ranking_key("score", "partner")
    )
    queries = lookup(queries, thresholds.toDF("profile", "floor"), ["profile"])
    queries = queries.withColumn("floor", F.coalesce("floor", _ranking_key("-1", "0")))
    queries = queries.withColumn(
        "need", _ranking_key("floor.score - tail", "-floor.precedence")
    )
    remaining = candidates.join(seeds, ["group", "profile"], "left_anti")
    remaining_scores = _scored(
        _candidate_tile_pairs(queries, stage(remaining), tile_size), depth
    )
    return _top_k_by_score(
        scores.drop("position").union(remaining_scores), depth, "profile"
    )


def _ranking_key(score: str, partner: str) -> Column:
    """Build a sort key where greater is better: higher score, then lower partner ID."""
    return F.expr(f"struct(bigint({score}) AS score, -bigint({partner}) AS precedence)")


def _collect_sorted_entries(name: str) -> Column:
    return F.sort_array(F.collect_list("entry")).alias(name)


def _candidate_tile_pairs(
    queries: DataFrame, candidates: DataFrame, tile_size: int
) -> DataFrame:
    """Return the tile pairs in which a candidate could exceed a query's threshold (``floor``).

    The candidate's upper bound (``top``) must exceed the threshold, and its prior (``lift``) must
    exceed the threshold minus the query's suffix sum (``need``). Tiles are pruned on their bounds
    alone, and the profile lists are joined back afterwards.
    """
    bounds_filter = "top > floor AND lift > need"
    upper_bounds = [F.max(name).alias(name) for name in ("top", "lift")]
    lower_bounds = [F.min(name).alias(name) for name in ("floor", "need")]
    active_queries = lookup(
        queries, candidates.groupBy("group").agg(*upper_bounds), ["group"]
    ).filter(bounds_filter)
    query_tiles = _aggregate_sorted_tiles(
        active_queries,
        "floor",
        tile_size,
        _collect_sorted_entries("owners"),
        *lower_bounds,
    )
    candidate_tiles = _aggregate_sorted_tiles(
        candidates, "top", tile_size, _collect_sorted_entries("others"), *upper_bounds
    )
    bounds = candidate_tiles.drop("others").withColumnRenamed("tile", "facing")
    pairs = (
        query_tiles.drop("owners")
        .join(bounds, "group")
        .filter(bounds_filter)
        .select("tile", "facing")
    )
    with_queries = lookup(pairs, query_tiles["tile", "group", "owners"], ["tile"])
    return lookup(with_queries, candidate_tiles["tile", "others"], {"facing": "tile"})


def _aggregate_sorted_tiles(
    entries: DataFrame, order: str, tile_size: int, *aggregates: Column
) -> DataFrame:
    """Sort each ``group`` by ``order``, split it into numbered tiles and aggregate per ``tile``."""
    numbered = number_rows(entries, ["group", order, "profile"])
    tiles = numbered.groupBy("group", F.expr(f"position div {tile_size} AS lot"))
    return stage(tiles.agg(F.min("position").alias("tile"), *aggregates).drop("lot"))


def _scored(meetings: DataFrame, depth: int) -> DataFrame:
    """Score each tile pair, keeping the top ``depth`` of ``others`` per profile in ``owners``."""
    return _repartition_for_compute(
        meetings, *meetings.drop("owners", "others").columns
    ).mapInArrow(
        partial(stripes.best_of_tiles, depth=depth),
        "profile LONG, partner LONG, score LONG, shared LONG",
    )


def _build_candidate_lists(
    rivals: Callable[[DataFrame, int], DataFrame],
    members: DataFrame,
    owners: DataFrame,
    depth: int,
) -> DataFrame:
    """Return the top ``depth`` members for each row of ``owners``, scored on large groups only."""
    top_profiles = rivals(owners, depth).selectExpr(
        "profile", "partner AS theirs", "shared"
    )
    partners = members.selectExpr("member AS partner", "profile AS theirs", "prior")
    top_members = top_k(partners, ["partner"], depth, ["theirs"]).drop("position")
    candidates = top_profiles.join(top_members, "theirs")
    candidates = candidates.selectExpr("profile", "partner", "shared + prior AS score")
    return owners["member", "profile"].join(
        stage(_top_k_by_score(candidates, depth, "profile")), "profile"
    )


def _top_members_by_prior(
    members: DataFrame, owners: DataFrame, depth: int
) -> DataFrame:
    """Pair each row of ``owners`` with the ``depth`` highest-prior members (the lowest IDs)."""
    positions = owners.selectExpr(
        "member", f"explode(sequence(1L, {depth})) AS position"
    )
    top_members = members.filter(F.col("member") <= depth)
    candidates = top_members.selectExpr(
        "member AS position", "member AS partner", "prior AS score"
    )
    candidates = F.broadcast(candidates) if depth <= _MAX_LEADERS else candidates
    return positions.join(candidates, "position")


def _expand_candidates(
    owners: DataFrame,
    get_candidates: Callable[[DataFrame, int], DataFrame],
    exclude: DataFrame | None,
    k: int,
) -> Iterator[DataFrame]:
    """Yield non-excluded candidates, increasing the depth for members with fewer than ``k``."""
    if exclude is None:
        yield get_candidates(owners, k + 1).filter("member != partner")
        return
    depth, has_pending = 4 * k + 1, True
    while has_pending:
        exclusions = exclude.withColumn("barred", F.lit(True))
        candidates = get_candidates(owners, depth).join(exclusions, _PAIR, "left")
        is_allowed = F.expr("barred IS NULL AND member != partner")
        yield candidates.filter(is_allowed)
        needs_expansion = (F.count("*") == depth) & (F.count_if(is_allowed) < k)
        pending = (
            candidates.groupBy("member")
            .agg(needs_expansion.alias("starved"))
            .filter("starved")
        )
        owners, metrics = run_with_metrics(
            stage, owners.join(pending, "member", "left_semi"), n=F.count("*")
        )
        depth = depth * _DEEPENING
        has_pending = metrics["n"] > 0
