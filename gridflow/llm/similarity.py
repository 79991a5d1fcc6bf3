"""Exact set-similarity join of texts over their distinct word shingles.

Two texts link when ``100 * |A & B| >= percent * |A | B|``. The order of all
shingle hashes is cut into fragments, so a text's set falls apart into one piece
for each fragment:

* *Candidates.* Linked sets differ in few shingles. Cut into more fragments than
  that, they agree on at least one whole piece, so texts are only compared when
  they share a piece. No linked pair is missed, and no corpus statistics are needed.
* *Overlaps.* The overlap of two candidates is counted for each fragment by
  itself and then summed for the pair, so a long text's set is never whole in
  one place.

Equal sets are collapsed first, and all sets of a bucket are compared with its
leader, the one with most copies. If some are not linked with it, the group's sets are
described by how they differ from the group's middle, what most of them hold. Edited copies
of one text have few such differences in common, and only sets that share one are compared.
A group of many copies thus costs about one comparison for each copy, and not one for each
pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.llm.common import map_batches, read_documents, stage, staged_for_now, text_slices
from gridflow.llm.components import connected_components
from gridflow.llm.words import mix, shingles, word_hashes

#: Overlaps are counted in so many fragments, named by a shingle's first bits.
FRAGMENT_BITS = 3
OVERLAP_FRAGMENTS = 1 << FRAGMENT_BITS

#: Size classes grow by this factor; it must be at least 100 / percent.
CLASS_GROWTH = 1.5

#: One pass over the pairs repeats sets of at most this share of all shingles, or of
#: this number of shingles if that is more. There are never more passes than the last figure.
PASS_SHARE, PASS_SHINGLES, MOST_PASSES = 0.25, 4_000_000, 32

#: Pieces are grouped in so many passes.
PIECE_PASSES = 4


def size_classes(percent: int, largest: int) -> list[tuple[int, int]]:
    """``(largest size, fragments)`` of each class of set sizes, up to ``largest``.

    Linked sets of at most ``size`` shingles differ in at most
    ``2 * size * (100 - percent) / (100 + percent)`` of them. There are a few
    more fragments than that, as some may be empty.
    """
    differ = lambda size: 2 * size * (100 - percent) // (100 + percent)
    size = next(s for s in range(1, 10_000) if differ(s + 1))  # up to here only equal sets link
    classes = [(size, 0)]
    while size < largest:
        size = max(size + 1, int(size * CLASS_GROWTH))
        classes.append((size, differ(size) + 3 + differ(size) // 64))
    return classes


def pieces(ordered: np.ndarray, percent: int, classes: list[tuple[int, int]], limits: np.ndarray) -> np.ndarray:
    """Hashes of the pieces of one sorted set, for its size class and, if linked
    sets can be in the next class, for that one too."""
    n, out = len(ordered), []
    first = int(np.searchsorted(limits, n))
    last = int(np.searchsorted(limits, 100 * n // percent))
    for k in range(first, last + 1):
        largest, fragments = classes[k]
        if not fragments:
            continue
        fragment = ((ordered >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(fragment, prepend=np.uint64(1 << 63)))
        salt = mix(fragment[starts] + np.uint64(k << 40))
        out.append(mix(np.add.reduceat(mix(ordered), starts) + salt))
        must_agree = fragments - 2 * largest * (100 - percent) // (100 + percent)
        if fragments - len(starts) >= must_agree:
            # All pieces that agree might be empty: linked sets also share one of their first shingles.
            prefix = ordered[: n - math.ceil(percent * n / 100) + 1]
            out.append(mix(prefix + mix(np.array([k], np.uint64))))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _sets(texts: list[str], length: int) -> Iterator[np.ndarray]:
    runs, at = shingles(*word_hashes(texts), length)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        yield np.unique(runs[a:b])


def _name(ordered: np.ndarray) -> int | None:
    """One 60-bit number that stands for the whole set; None for an empty one."""
    if not len(ordered):
        return None
    return int(mix(mix(ordered ^ np.uint64(len(ordered))).sum(dtype=np.uint64, keepdims=True))[0] >> np.uint64(4))


def shingle_sets(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, node, pieces``: each text's set size, the number that
    stands for its set, and the hashes of its pieces."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            sets = list(_sets(texts, length))
            classes = size_classes(percent, 2 + 100 * max(map(len, sets)) // percent)
            limits = np.array([size for size, _ in classes])
            found = [pieces(s, percent, classes, limits) if len(s) else s for s in sets]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_name(s) for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(ends, np.concatenate(found).view(np.int64)),
                ],
                ["doc_id", "n_shingles", "node", "pieces"],
            )

    return map_batches(docs.select("doc_id", "text"), describe, "doc_id long, n_shingles long, node long, pieces array<long>")


def set_fragments(docs: DataFrame, length: int) -> DataFrame:
    """``node, fragment, n, part``: each distinct set, cut by the shingle order.

    Within a fragment, the 32 bits behind those that name it stand for a shingle: two
    texts of a thousand words have a wrong common shingle once in 30,000 times.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            sets = [s for s in _sets(texts, length) if len(s)]
            bounds = np.array([(i << 64) // OVERLAP_FRAGMENTS for i in range(1, OVERLAP_FRAGMENTS)], np.uint64)
            short = lambda part: (part >> np.uint64(32 - FRAGMENT_BITS)).astype(np.uint32).view(np.int32)
            parts = [short(p) for s in sets for p in np.split(s, np.searchsorted(s, bounds))]
            repeat = lambda values: np.repeat(np.array(values, np.int64), OVERLAP_FRAGMENTS)
            ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(repeat([_name(s) for s in sets])),
                    pa.array(np.tile(np.arange(OVERLAP_FRAGMENTS, dtype=np.int32), len(sets))),
                    pa.array(repeat([len(s) for s in sets])),
                    pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *parts])),
                ],
                ["node", "fragment", "n", "part"],
            )

    return map_batches(docs.select("text"), cut, "node long, fragment int, n long, part array<int>").dropDuplicates(["node", "fragment"])


def overlaps(pairs: DataFrame, fragments: DataFrame, *more: Column) -> DataFrame:
    """``a, b, n_a, n_b, common`` for pairs of sets, counted fragment by fragment and
    then summed; ``more`` are further aggregates."""
    of = lambda side: fragments.select(F.col("node").alias(side), "fragment", F.col("n").alias(f"n_{side}"), F.col("part").alias(f"part_{side}"))
    return (
        pairs.join(of("a"), "a")
        .join(of("b"), ["b", "fragment"])
        .groupBy("a", "b", "n_a", "n_b")
        .agg(F.sum(F.size(F.array_intersect("part_a", "part_b"))).alias("common"), *more)
    )


def links(percent: int) -> Column:
    return F.expr(f"100 * common >= {percent} * (n_a + n_b - common)")


def compare_with_leaders(stars: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """Overlaps of leaders ``a`` and members ``b``, with the shingles in which they
    differ: the member's own first, as they are the rarer ones."""
    differ = lambda x, y: F.sort_array(F.flatten(F.collect_list(F.array_except(x, y))))
    found = overlaps(stars, fragments, differ("part_b", "part_a").alias("own"), differ("part_a", "part_b").alias("lacking"))
    return found.select("a", "b", "n_a", "n_b", links(percent).alias("linked"), F.concat("own", "lacking").alias("differing"))


def differences_from_middle(compared: DataFrame) -> DataFrame:
    """``a, node, n, differing`` for all sets of the groups with unlinked members, leaders
    included: the shingles in which a set differs from the middle of its group.

    The middle holds what more than half of the group's sets hold; it need not be a set of
    the corpus. It differs from the leader in the shingles in which most members do.
    """
    rows = compared.join(compared.where("NOT linked").select("a").distinct(), "a", "left_semi")
    members = rows.groupBy("a", "n_a").agg(F.count("*").alias("members"))
    common = rows.select("a", F.explode("differing").alias("shingle")).groupBy("a", "shingle").count()
    common = common.join(members, "a").where("2 * count > members").groupBy("a").agg(F.collect_list("shingle").alias("middle"))
    middles = members.join(common, "a", "left").select("a", "n_a", F.coalesce("middle", F.array().cast("array<int>")).alias("middle"))
    other = F.concat(F.array_except("differing", "middle"), F.array_except("middle", "differing"))
    found = rows.select("a", "b", "n_b", "differing").join(middles.drop("n_a"), "a").select("a", F.col("b").alias("node"), F.col("n_b").alias("n"), F.sort_array(other).alias("differing"))
    return found.union(middles.select("a", "a", "n_a", F.sort_array("middle")))


def linked_members(rows: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links that connect the sets of groups whose members aren't all linked to their
    leader, from the staged ``differences_from_middle``.

    Let ``d(x)`` be the number of shingles in which ``x`` differs from the middle of its
    group. ``x`` and ``y`` link if they differ in at most ``r (|x| + |y|)`` shingles, with
    ``r = (100 - percent) / (100 + percent)``. With ``room(x) = r |x| - d(x)``:

    * If ``room(x) + room(y) >= 0``, they link. So both link to the set with most room, and
      all such sets, the core, are connected by one link each.
    * Otherwise they link only if at least ``-(room(x) + room(y)) / 2`` of their differences
      are the same. One of the two is outside the core. As in any fixed order two sets with
      ``c`` common elements share one of the first ``size - c + 1`` of each, only so many
      have to be joined. Behind the first common one, both must still have ``c - 1`` others.
    """
    unlike, alike = 100 + percent, 100 - percent  # whole numbers keep the limit exact
    rows = rows.withColumn("room", F.col("n") * alike - F.size("differing") * unlike)
    cores = rows.groupBy("a").agg(F.max(F.struct("room", "node")).alias("core"))
    rows = rows.join(cores, "a").withColumn("inside", F.col("room") + F.col("core.room") >= 0)
    near = rows.where("inside AND node <> core.node").select(F.col("core.node").alias("a"), F.col("node").alias("b"))

    def first(side: str, rows: DataFrame, missing: Column) -> DataFrame:
        least = F.greatest(F.ceil(missing / (2 * unlike)), F.lit(1))
        some = F.slice("differing", 1, F.greatest(F.size("differing") - least + 1, F.lit(0)).cast("int"))
        member = F.struct("node", F.size("differing").alias("size"), "room", "inside").alias(side)
        return rows.select("a", member, F.posexplode(some).alias(f"{side}_at", "shingle"))

    x = first("x", rows, F.col("core.room") - F.col("room"))
    y = first("y", rows.where("NOT inside"), -F.col("core.room") - F.col("room"))
    enough = f"{2 * unlike} * least(x.size - x_at, y.size - y_at) >= -(x.room + y.room)"
    pairs = x.join(y, ["a", "shingle"]).where(f"x.node <> y.node AND (x.inside OR x.node < y.node) AND {enough}")
    pairs = pairs.select("a", F.col("x.node").alias("x"), F.col("y.node").alias("y")).distinct()
    of = lambda side: rows.select("a", F.col("node").alias(side), F.col("room").alias(f"room_{side}"), F.col("differing").alias(f"differing_{side}"))
    both = pairs.join(of("x"), ["a", "x"]).join(of("y"), ["a", "y"])
    same = F.size(F.array_intersect("differing_x", "differing_y"))
    far = both.where(F.col("room_x") + F.col("room_y") + 2 * unlike * same >= 0)
    return near.union(far.select("x", "y"))


def pairs_with_leaders(described: DataFrame) -> DataFrame:
    """``a, b``: the leader of each group of sets that share a piece, with each other member.

    The pieces take more room than anything else here, so a part of them is shuffled at a time.
    """
    nodes = (
        described.where("size(pieces) > 0")
        .groupBy("node")
        .agg(F.first("pieces").alias("pieces"), F.count("*").alias("copies"))
        # The more copies, the smaller the key: three bits above the 60 of the node.
        .select(F.expr("shiftleft(7 - least(7, CAST(log2(copies) AS BIGINT)), 60) + node").alias("key"), "pieces")
    )
    node_of = lambda key: F.col(key).bitwiseAND((1 << 60) - 1)
    found = []
    with staged_for_now(nodes, "nodes") as nodes:
        for number in range(PIECE_PASSES):
            some = F.filter("pieces", lambda piece: F.pmod(piece, F.lit(PIECE_PASSES)) == number)
            rows = nodes.select("key", F.explode(some).alias("piece")).repartition("piece")  # shuffled once, for both the grouping and the join
            shared = rows.groupBy("piece").agg(F.min("key").alias("leader"), F.max("key").alias("other")).where("leader < other")
            stars = rows.join(shared.select("piece", "leader"), "piece").where("key <> leader")
            found.append(stage(stars.select(node_of("leader").alias("a"), node_of("key").alias("b")).distinct(), "pairs"))
    return reduce(DataFrame.union, found).distinct()


def count_passes(stars: DataFrame, described: DataFrame) -> int:
    """How many passes over ``stars`` keep what one pass repeats in proportion to the texts."""
    sizes = described.groupBy("node").agg(F.first("n_shingles").alias("n"))
    ends = stars.select(F.explode(F.array("a", "b")).alias("node"))
    repeated = ends.join(sizes, "node").agg(F.sum("n")).first()[0] or 0
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    return max(1, min(MOST_PASSES, math.ceil(repeated / max(PASS_SHARE * total, PASS_SHINGLES))))


def links_of_groups(stars: DataFrame, fragments: DataFrame, percent: int, passes: int) -> DataFrame:
    """``a, b``: links that connect all linked sets of the leaders ``a`` and members ``b``.

    A set is repeated for each of its leaders, and so are its differences from them. The
    groups are therefore dealt over passes, and each pass leaves only its links behind.
    """
    found = []
    for number in range(passes):
        some = stars.where(F.pmod(F.xxhash64("a"), F.lit(passes)) == number)
        with staged_for_now(compare_with_leaders(some, fragments, percent), "compared") as compared:
            with staged_for_now(differences_from_middle(compared), "differences") as differences:
                near = compared.where("linked").select("a", "b")
                found.append(stage(near.union(linked_members(differences, percent)), "links"))
    return reduce(DataFrame.union, found)


def similar_groups(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own
    included. A null text, or one without words, has no shingles and stands
    alone; so does a row whose group has no other ``doc_id``. Repeated rows come
    out as often as they went in.
    """
    described = stage(shingle_sets(docs, length, percent), "shingles")
    stars = stage(pairs_with_leaders(described), "stars")

    compared_nodes = stars.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = described.join(compared_nodes, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    fragments = stage(set_fragments(docs.join(texts.select("doc_id").distinct(), "doc_id", "left_semi"), length), "fragments")
    groups = connected_components(links_of_groups(stars, fragments, percent, count_passes(stars, described)))

    nodes = described.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    nodes = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = nodes.join(first, "component").select("node", "component_id")
    return described.join(names, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group: that with the smallest ``doc_id``.

    Texts without words have no group and all stay, as do rows without an id. Of
    repeated rows (the same id and text) one stays.
    """
    groups = stage(similar_groups(docs, length, percent), "groups")
    copies = groups.where("doc_id <> component_id").select("doc_id")
    repeated = groups.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    once = docs.join(copies.union(repeated).distinct(), "doc_id", "left_anti")
    again = docs.join(repeated.join(copies, "doc_id", "left_anti"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(again).select(docs.columns)


def run_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of three-word shingles overlap by 90 percent."""
    return similar_groups(read_documents(spark, folder), length=3, percent=90)
