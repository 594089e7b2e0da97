"""Finds documents whose word shingles overlap: an exact Jaccard self-join.

A document is the set of its lower-cased word shingles. Two documents link
when the sets' intersection is at least ``percent`` per cent of their union.
The search works on groups of similar documents instead of pairs:

1. *Families.* The shingles are dealt into more parts than two linked sets can
   differ in, so linked sets agree in some whole parts. Sets that share a part
   join one family; a link never leaves its family. Linked sets agree in more
   parts than one, so each set can spare those that most others have, and a
   common passage does not tie documents together.
2. *Token-group matrix.* Inside a family, sets close to a common leader form a
   group, and the matrix notes which shingles occur in which group. A set's
   overlap with a group's union bounds its overlap with every member, so only
   groups that reach the threshold are opened and compared set by set.
3. Links give connected components. Pairs inside a component are not listed.

Families above ``FAMILY_BLOCK`` sets are split into blocks, and every pair of
blocks is searched, which keeps tasks bounded without losing a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomhouse.llm.text import KeyFilter, mix, read_documents, shingle_rows, text_blocks, text_key, run_hashes
from loomhouse.operators.graph import linked_components
from loomhouse.sources.store import materialize

SHINGLE_WORDS = 4
PERCENT = 85
FAMILY_BLOCK = 2_000


def shingle_sets(data: np.ndarray, rows: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each row, sorted, and the rows' offsets in them."""
    shingles, _, sets = shingle_rows(data, rows, words)
    return shingles, sets


def set_keys(shingles: np.ndarray, sets: np.ndarray) -> np.ndarray:
    return run_hashes(shingles, sets[:-1], sets[1:], "text").view(np.int64)


def _unseen(keys: np.ndarray, seen: set[int]) -> np.ndarray:
    """Where ``keys`` has a key for the first time; ``seen`` holds those of a task's earlier rows."""
    new = []
    for i, key in enumerate(keys.tolist()):
        if key not in seen:
            seen.add(key)
            new.append(i)
    return np.array(new, np.int64)


def _size_classes(percent: int, largest: int) -> np.ndarray:
    """Upper ends of size classes such that linked sets are in the same or neighbouring classes."""
    ends = [0]
    while ends[-1] < largest:
        ends.append((ends[-1] + 1) * 100 // percent)
    ends.append((ends[-1] + 1) * 100 // percent)
    return np.array(ends)


def part_keys(shingles: np.ndarray, sets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(set index, key, dealing) of every part that is large enough to tell.

    ``dealing`` numbers a set's dealings in its low seven bits. The rest is how many of
    that dealing's parts can be spared: linked sets agree in more parts than that.
    """
    size = np.diff(sets)
    ends = _size_classes(percent, int(size.max(initial=0)))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for step in (0, 1):  # the set's own class, and the next one, where larger partners are
        class_no = np.searchsorted(ends, size) + step
        # The most shingles by which linked sets of the class can differ.
        differ = (100 - percent) * (200 * ends[np.minimum(class_no, len(ends) - 1)] // (100 + percent)) // 100
        parts = differ + 1 + np.where(differ > 0, 1 + differ // 4, 0)
        # A part of one shingle says little: it would tie texts with a common line together. It has to do
        # where the class's smallest sets have few shingles for each part.
        smallest = ends[np.clip(class_no - 2, 0, len(ends) - 1)] + 1
        least = np.where(5 * smallest >= 16 * parts, 2, 1)
        todo, level = np.flatnonzero(size), 0
        while len(todo):
            base = np.r_[0, np.cumsum(parts[todo])]
            own = np.repeat(np.arange(len(todo)), size[todo])
            at = sets[todo][own] + np.arange(len(own)) - np.repeat(np.cumsum(size[todo]) - size[todo], size[todo])
            dealt = mix(shingles[at] + np.uint64(level + 1)) % parts[todo][own].astype(np.uint64)
            slot = base[own] + dealt.astype(np.int64)
            total = np.zeros(base[-1], np.uint64)
            np.add.at(total, slot, mix(shingles[at]))
            owner = np.repeat(np.arange(len(todo)), parts[todo])
            filled = np.bincount(slot, minlength=base[-1]) >= least[todo][owner]
            part = np.arange(base[-1]) - base[owner]
            tag = (class_no[todo][owner] * 64 + level) * (1 << 32) + part
            keys = mix(total ^ mix(tag.astype(np.uint64)))
            # Sets that agree in so many parts agree in a filled one, unless all of these may be too small.
            agreed = np.bincount(owner[filled], minlength=len(todo)) - differ[todo]
            dealing = np.maximum(agreed - 1, 0) * 128 + step * 64 + level
            found.append((todo[owner[filled]], keys[filled], dealing[owner[filled]]))
            todo, level = todo[agreed <= 0], level + 1
    owners, keys, dealings = (np.concatenate(x) for x in zip(*found))
    return owners, keys.view(np.int64), dealings


def _family_rows(words: int, percent: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, data, rows in text_blocks(batch.column("text")):
                shingles, sets = shingle_sets(data, rows, words)
                members, size = set_keys(shingles, sets), np.diff(sets)
                # Copies have the same parts.
                new = np.zeros(len(members), bool)
                new[_unseen(members, seen)] = True
                owners, keys, dealings = part_keys(shingles[np.repeat(new, size)], np.r_[0, np.cumsum(size[new])], percent)
                yield pa.record_batch({"part": keys, "member": members[new][owners], "dealing": dealings.astype(np.int32)})
    return scan


def shared_parts(parts: DataFrame) -> DataFrame:
    """(member, hub): each set with the smallest one that has the same part.

    The parts that most sets have, such as a lone shingle of a common passage, are
    left out, as many of each dealing as can be spared. Of the parts on which two
    linked sets agree, the one that the fewest sets have is never among them.
    """
    same = Window.partitionBy("part")
    common = (parts.withColumn("hub", F.min("member").over(same)).withColumn("last", F.max("member").over(same))
              .withColumn("holders", F.count(F.lit(1)).over(same)).where("hub < last")
              .select("member", "dealing", "hub", "holders", "part").distinct())
    rank = F.row_number().over(Window.partitionBy("member", "dealing").orderBy(F.desc("holders"), F.desc("part")))
    return (common.withColumn("rank", rank).where(F.col("rank") > F.shiftright("dealing", 7))
            .where("member > hub").select("member", "hub").distinct())


def _set_rows(words: int, wanted: KeyFilter):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, data, rows in text_blocks(batch.column("text")):
                shingles, sets = shingle_sets(data, rows, words)
                keys, raw = set_keys(shingles, sets), shingles.tobytes()
                once = _unseen(keys, seen)
                keep = once[wanted.may_hold(keys[once]) & (np.diff(sets)[once] > 0)]
                yield pa.record_batch({"member": keys[keep], "shingles": pa.array(
                    [raw[8 * sets[i]: 8 * sets[i + 1]] for i in keep], pa.binary())})
    return scan


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set of distinct tokens the smallest index of a set it is linked with, directly or not."""
    size, n = np.array([len(s) for s in sets]), len(sets)
    offset, row = np.r_[0, np.cumsum(size)], np.repeat(np.arange(n), size)
    _, tokens, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Rare tokens come first: linked sets share one of the first tokens, so many that the rest is below the threshold.
    tokens = np.argsort(np.argsort(counts, kind="stable"))[tokens]
    tokens = tokens[np.lexsort((tokens, row))]
    early = np.flatnonzero(np.arange(len(tokens)) - offset[row] <= size[row] - (percent * size[row] + 99) // 100)
    early_offset = np.searchsorted(early, offset)
    by_token = early[np.argsort(tokens[early], kind="stable")]
    holders, token_offset = row[by_token], np.searchsorted(tokens[by_token], np.arange(len(counts) + 1))
    root, group_of = np.arange(n), np.full(n, -1)
    # Tokens of more than a quarter of the sets are columns of a dense matrix, the others lists of sets.
    rare = int(np.count_nonzero(4 * counts <= n))
    dense = np.zeros((n, len(counts) - rare), np.float32 if len(counts) < 1 << 24 else np.float64)
    frequent = tokens >= rare
    dense[row[frequent], tokens[frequent] - rare] = 1
    listed = np.flatnonzero(~frequent)
    listed = listed[np.argsort(tokens[listed], kind="stable")]
    list_offset, listed = np.searchsorted(tokens[listed], np.arange(rare + 1)), row[listed]

    def slices(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        length = end - begin
        return np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())

    def candidates(members: np.ndarray) -> np.ndarray:
        """Sets that share an early token with one of the members."""
        known = np.unique(tokens[early[slices(early_offset[members], early_offset[members + 1])]])
        found = np.zeros(n, bool)
        found[holders[slices(token_offset[known], token_offset[known + 1])]] = True
        return np.flatnonzero(found)

    def overlaps(of: np.ndarray, members: np.ndarray) -> np.ndarray:
        """How many tokens of each member are among ``of``."""
        of = np.unique(of)
        few, many = np.split(of, [np.searchsorted(of, rare)])
        column = np.zeros(dense.shape[1], dense.dtype)
        column[many - rare] = 1
        found = (dense @ column)[members] if 4 * len(members) > n else dense[members] @ column
        return found.astype(np.int64) + np.bincount(listed[slices(list_offset[few], list_offset[few + 1])], minlength=n)[members]

    def linked(one: int, members: np.ndarray) -> np.ndarray:
        common = overlaps(tokens[offset[one]: offset[one + 1]], members)
        return 100 * common >= percent * (size[one] + size[members] - common)

    groups = []
    for one in range(n):
        if group_of[one] < 0:
            near = candidates(np.array([one]))
            near = near[group_of[near] < 0]
            group = near[linked(one, near)] if len(near) > 1 else near
            group_of[group], root[group] = len(groups), one
            groups.append(group)
    for k, group in enumerate(groups):
        # Sets of later groups, as queries against this group's column of the matrix.
        queries = candidates(group)
        queries = queries[(group_of[queries] > k) & (root[queries] != root[group[0]])]
        if not len(queries):
            continue
        union = tokens[slices(offset[group], offset[group + 1])]
        open_to = 100 * overlaps(union, queries) >= percent * np.maximum(size[queries], size[group].min())
        for query in queries[open_to]:
            if root[query] != root[group[0]] and linked(query, group).any():
                a, b = sorted((root[query], root[group[0]]))
                root[root == b] = a
    return root


def _search(percent: int):
    """Links of whole families; rows arrive sorted by family."""
    def links(family: list[tuple[int, bytes]]) -> tuple[list[int], list[int]]:
        names = np.array([name for name, _ in family])
        root = linked_sets([np.frombuffer(raw, np.uint64) for _, raw in family], percent)
        away = np.flatnonzero(root != np.arange(len(root)))
        return names[away].tolist(), names[root[away]].tolist()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, family = None, []
        for batch in batches:
            left, right = [], []
            for key, name, raw in zip(*(batch.column(c).to_pylist() for c in ("family", "member", "shingles"))):
                if key != current:
                    if len(family) > 1:
                        for side, found in zip((left, right), links(family)):
                            side.extend(found)
                    current, family = key, []
                family.append((name, raw))
            yield pa.record_batch({"left": pa.array(left, pa.int64()), "right": pa.array(right, pa.int64())})
        if len(family) > 1:
            left, right = links(family)
            yield pa.record_batch({"left": pa.array(left, pa.int64()), "right": pa.array(right, pa.int64())})
    return search


def similar_sets(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(node, component) of the keys of all shingle sets that link with a different set."""
    if percent < 80:
        raise ValueError("percent must be 80 or more")
    texts = docs.select("text")
    parts = texts.mapInArrow(_family_rows(words, percent), "part long, member long, dealing int")
    families = materialize(linked_components(shared_parts(parts), "member", "hub"), "families")
    sets = (texts.mapInArrow(_set_rows(words, KeyFilter(families, "node")), "member long, shingles binary")
            .groupBy("member").agg(F.first("shingles").alias("shingles")))
    blocks = (families.groupBy("component").count()
              .select("component", F.ceil(F.col("count") / FAMILY_BLOCK).cast("long").alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    placed = (families.join(blocks, "component")
              .select(F.col("node").alias("member"), "component", own.alias("own"),
                      F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"), "blocks")
              .where("own != other or blocks = 1")  # a pair of blocks covers both
              .select("member", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))
                      .alias("family")))
    links = (sets.join(placed, "member").repartition("family").sortWithinPartitions("family", "member")
             .mapInArrow(_search(percent), "left long, right long"))
    return linked_components(links, "left", "right")


def _described(words: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, rows in text_blocks(batch.column("text")):
                shingles, sets = shingle_sets(data, rows, words)
                part = batch.slice(row, len(rows) - 1)
                yield pa.record_batch({"doc_id": part.column("doc_id"), "row_key": part.column("row_key").cast(pa.binary()),
                                       "n_shingles": np.diff(sets), "member": set_keys(shingles, sets)})
    return scan


def row_key() -> Column:
    """A digest of a document's id and text."""
    return text_key(F.concat_ws(":", F.col("doc_id").cast("string"), F.lit(""), F.coalesce("text", F.lit(""))))


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, row_key, n_shingles, component_id and component.

    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included; ``component`` names the component itself. Words are runs of
    characters other than ASCII blanks; A-Z count as a-z. A text of fewer than
    ``words`` words is one shingle. Texts without words, null ones included,
    have none, link with nothing and have no component. Repeated rows link with
    each other. A null doc_id is never the smallest; where all are null,
    component_id is too.
    """
    id_type = dict(docs.dtypes)["doc_id"]
    described = materialize(
        docs.select("doc_id", row_key().alias("row_key"), "text")
        .mapInArrow(_described(words), f"doc_id {id_type}, row_key binary, n_shingles long, member long"), "shingles")
    roots = similar_sets(docs, words, percent).withColumnRenamed("node", "member")
    grouped = (described.where("n_shingles > 0").groupBy("member").agg(F.min("doc_id").alias("least"))
               .join(roots, "member", "left").withColumn("component", F.coalesce("component", "member")))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.select("member", "component").join(least, "component")
    some = F.col("n_shingles") > 0
    return (described.join(named, "member", "left")
            .select("doc_id", "row_key", "n_shingles", F.when(some, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
                    F.when(some, F.col("component")).alias("component")))


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each component: that with the smallest doc_id.

    Texts without words all stay. Of rows with the same id, the one with the
    smaller digest stays.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = (similar_documents(docs, words, percent).where(F.col("component").isNotNull())
            .groupBy("component").agg(first.alias("_row_key")).select("_row_key"))
    some = F.coalesce("text", F.lit("")).rlike(r"[^ \t\n\x0B\f\r]")
    chosen = (docs.where(some).withColumn("_row_key", row_key()).join(kept, "_row_key", "left_semi")
              .dropDuplicates(["_row_key"]).select(*docs.columns))
    return chosen.unionByName(docs.where(~some))


def similar_documents_report(spark: SparkSession, base: str) -> DataFrame:
    """The component of near-duplicates that each document belongs to."""
    return similar_documents(read_documents(spark, base)).select("doc_id", "n_shingles", "component_id")
