"""Near-duplicate documents: an exact Jaccard join of word n-gram sets.

Every set is ordered by how many sets share an n-gram, rarest first. Two sets
that overlap enough must then share an n-gram among the first few (the prefix),
and most documents have none there that any other has. What is left is joined
with prefix trees: sets that begin alike share the counting of their overlaps,
and a subtree ends where too few n-grams remain to reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.batches import by_size
from starling.llm.components import components
from starling.operators.lineage import cut_lineage

# Text bytes whose n-grams are counted in one task.
BYTES_PER_PART = 16_000_000
# Sets joined with one prefix tree.
SETS_PER_TREE = 1_000
# Document ids broadcast at most; more are joined by a shuffle.
MOST_BROADCAST_IDS = 500_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def ngram_sets(texts: list[bytes | None], width: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct word n-grams. Words are runs
    of anything but ASCII white space, A-Z in lower case. A text with fewer than
    ``width`` words is one n-gram; one without words has none."""
    hashes: dict[bytes, int] = {}
    out = []
    for text in texts:
        words = text.lower().split() if text else []
        for word in words:
            if word not in hashes:
                hashes[word] = xxhash.xxh3_64_intdigest(word)
        word = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        n = min(width, len(words))
        gram = np.full(max(0, len(words) - n + 1) if n else 0, n, np.uint64)
        for k in range(n):
            gram = (gram ^ word[k:k + len(gram)]) * MIX
            gram ^= gram >> np.uint64(32)
        out.append(np.unique(gram))
    return out


def prefix_length(size: np.ndarray, percent: int) -> np.ndarray:
    """N-grams of a set of which one must be shared with any similar set."""
    return size - -(-percent * size // 100) + 1


def tree_links(sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets connected by pairs of at least ``percent``
    Jaccard similarity. ``sizes`` are the sets' full sizes; ``sets`` hold, in one
    common order, at least those n-grams that occur in more than one set.

    The sorted sets are a prefix tree without its nodes: a range of sets that
    agree up to a depth is a subtree.
    """
    n = len(sets)
    value, token = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.cumsum([0, *map(len, sets)])
    owner = np.repeat(np.arange(n), np.diff(bounds))
    by_token = np.argsort(token, kind="stable")
    holders, first = owner[by_token], np.searchsorted(token[by_token], np.arange(len(value) + 1))
    rows = [token[a:b] for a, b in zip(bounds, bounds[1:])]
    order = sorted(range(n), key=lambda i: rows[i].tolist())
    parent = list(range(n))
    links = []

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def holding(tokens: np.ndarray) -> np.ndarray:
        """How many of the tokens each set has."""
        if len(tokens) == 1:
            return np.bincount(holders[first[tokens[0]]:first[tokens[0] + 1]], minlength=n)
        count = first[tokens + 1] - first[tokens]
        at = np.repeat(first[tokens] - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.bincount(holders[at], minlength=n)

    stack = [(0, n, 0, np.zeros(n, np.int64))]
    while stack:
        low, high, depth, overlap = stack.pop()
        inside = order[low:high]
        longest = max(len(rows[i]) for i in inside) - depth
        # 100 * overlap >= percent * union, with the smallest set of the subtree.
        smallest = sizes[inside].min()
        if not (((100 + percent) * (overlap + longest) >= percent * (sizes + smallest)).sum() > 1):
            continue
        if high - low == 1:
            i = inside[0]
            overlap = overlap + holding(rows[i][depth:]) if len(rows[i]) > depth else overlap
            similar = np.flatnonzero((100 + percent) * overlap >= percent * (sizes + sizes[i]))
            for j in similar.tolist():
                a, b = find(i), find(j)
                if a != b:
                    parent[max(a, b)] = min(a, b)
                    links.append((i, j))
            continue
        # The first and last set of a sorted range agree as far as all do.
        x, y = rows[inside[0]], rows[inside[-1]]
        short = min(len(x), len(y))
        differ = np.flatnonzero(x[depth:short] != y[depth:short])
        agreed = depth + int(differ[0]) if len(differ) else short
        if agreed > depth:
            stack.append((low, high, agreed, overlap + holding(x[depth:agreed])))
            continue
        start = low
        for k in range(low + 1, high + 1):
            if k == high or len(rows[order[start]]) == depth or rows[order[k]][depth] != rows[order[start]][depth]:
                stack.append((start, k, depth, overlap))
                start = k
    return links


def _ordered_sets(docs: DataFrame, width: int, percent: int, parts: int) -> tuple[DataFrame, DataFrame]:
    """The documents (doc_id, text_hash, n_shingles, set_id), and those distinct sets
    that can be similar to another: set_id, size, tokens and prefix."""
    key = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("text_hash"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, 1):
                sets = ngram_sets(part.column(1).to_pylist(), width)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array([len(s) for s in sets], pa.int64()), pa.array(_set_ids(sets))],
                    names=["doc_id", "text_hash", "n_shingles", "set_id"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """N-grams by parts of their range, each set once a batch."""
        edges = (np.arange(1, parts, dtype=float) / parts * 2.0**64).astype(np.uint64)
        for batch in batches:
            for part in by_size(batch, 0, 32 << 20):
                found: dict[int, np.ndarray] = {}
                for piece in by_size(part, 0, 4 << 20):
                    sets = ngram_sets(piece.column(0).to_pylist(), width)
                    found.update(zip(_set_ids(sets).tolist(), sets))
                found.pop(0, None)
                if not found:
                    continue
                ids, sets = np.array(list(found), np.int64), list(found.values())
                sizes = np.array([len(s) for s in sets], "<u4")
                cuts = np.zeros((len(sets), parts + 1), np.int32)
                cuts[:, -1] = sizes
                for row, s in zip(cuts, sets):
                    row[1:-1] = np.searchsorted(s, edges)
                for k in range(parts):
                    here = np.flatnonzero(cuts[:, k + 1] > cuts[:, k])
                    if len(here):
                        yield _blobs(("part", "set_id", "size", "run", "gram"), k, ids[here], sizes[here],
                                     (cuts[here, k + 1] - cuts[here, k]).astype("<u4"),
                                     np.concatenate([sets[i][cuts[i, k]:cuts[i, k + 1]] for i in here]))

    def rank(table: pa.Table) -> pa.Table:
        """Drop the n-grams that only one set has; put the number of sets before
        the hash of the others, so that they sort rarest first."""
        ids, size, run, gram = _joined(table, ("set_id", "<i8"), ("size", "<u4"), ("run", "<u4"), ("gram", "<u8"))
        ids, size = np.repeat(ids, run), np.repeat(size, run)
        order = np.lexsort((ids, gram))
        new = np.ones(len(gram), bool)
        new[1:] = (np.diff(gram[order]) != 0) | (np.diff(ids[order]) != 0)
        order = order[new]
        gram = gram[order]
        first = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
        count = np.diff(np.append(first, len(gram)))
        count = np.repeat(count, count)
        shared = count > 1
        order, gram, count = order[shared], gram[shared], count[shared]
        ids, size = ids[order], size[order]
        often = np.minimum(count, (1 << 15) - 1).astype(np.uint64)
        token = (often << np.uint64(48)) | (gram & np.uint64((1 << 48) - 1))
        target = (ids.view(np.uint64) * MIX >> np.uint64(32)).astype(np.int64) % parts
        order = np.lexsort((ids, target))
        ids, size, token, target = ids[order], size[order], token[order], target[order]
        rows = []
        for k in np.unique(target):
            a, b = np.searchsorted(target, [k, k + 1])
            own, start, runs = np.unique(ids[a:b], return_index=True, return_counts=True)
            rows.append(_blobs(("part", "set_id", "size", "run", "gram"), int(k), own, size[a:b][start], runs.astype("<u4"), token[a:b]))
        return pa.Table.from_batches(rows, schema=_blob_schema(("part", "set_id", "size", "run", "gram")))

    def choose(table: pa.Table) -> pa.Table:
        """The sets whose prefix has an n-gram that others have."""
        ids, size, run, token = _joined(table, ("set_id", "<i8"), ("size", "<u4"), ("run", "<u4"), ("gram", "<u8"))
        ids, size = np.repeat(ids, run), np.repeat(size, run)
        order = np.lexsort((token, ids))
        ids, size, token = ids[order], size[order].astype(np.int64), token[order].view(np.int64)
        own, start, count = np.unique(ids, return_index=True, return_counts=True)
        left = prefix_length(size[start], percent) - (size[start] - count)
        rows = [(own[i], size[start[i]], token[start[i]:start[i] + count[i]].tobytes(), token[start[i]:start[i] + min(left[i], count[i])])
                for i in np.flatnonzero(left > 0)]
        columns = zip(*rows) if rows else ((),) * 4
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names=["set_id", "size", "tokens", "prefix"])

    blobs = "part int, set_id binary, size binary, run binary, gram binary"
    described = cut_lineage(texts.mapInArrow(describe, f"doc_id {key}, text_hash long, n_shingles long, set_id long"))
    sets = (texts.select("text").mapInArrow(deal, blobs).groupBy("part").applyInArrow(rank, blobs)
            .groupBy("part").applyInArrow(choose, "set_id long, size long, tokens binary, prefix array<long>"))
    return described, cut_lineage(sets)


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """A hash of each set; 0 for the empty set alone."""
    return np.array([(xxhash.xxh3_64_intdigest(s.tobytes()) or 1) if len(s) else 0 for s in sets], np.uint64).view(np.int64)


def _blob_schema(names: tuple[str, ...]) -> pa.Schema:
    return pa.schema([(names[0], pa.int32()), *((n, pa.binary()) for n in names[1:])])


def _blobs(names: tuple[str, ...], part: int, *arrays: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *(pa.array([a.tobytes()]) for a in arrays)],
                                      schema=_blob_schema(names))


def _joined(table: pa.Table, *columns: tuple[str, str]) -> list[np.ndarray]:
    return [np.concatenate([np.frombuffer(b, kind) for b in table[name].to_pylist()]) for name, kind in columns]


def _linker(percent: int, most: int | None = None):
    """Joins runs of rows with equal ``home``, ``most`` rows at a time if given."""

    def links(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        found = tree_links(np.array([r[2] for r in rows]), [np.frombuffer(r[3], np.int64) for r in rows], percent)
        return pa.RecordBatch.from_arrays([pa.array([rows[i][1] for i, _ in found], pa.int64()),
                                           pa.array([rows[j][1] for _, j in found], pa.int64())], names=["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, int, bytes]] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (row[0] != held[0][0] or len(held) == most):
                    if len(held) > 1:
                        yield links(held)
                    held = []
                held.append(row)
        if len(held) > 1:
            yield links(held)

    return link


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links within the sets, which connect exactly the similar ones.

    First, sets meet at one n-gram of their prefix, chosen by hash: most near
    copies do, and large groups are cut into several trees. Then every n-gram
    whose sets are not all connected yet is joined in full, one n-gram for each
    distinct group of sets; groups too large for one tree are split into blocks,
    each pair of which gets a tree.
    """
    found = []
    for seed in range(3):
        home = F.array_min(F.transform("prefix", lambda t: F.xxhash64(F.lit(seed), t)))
        near = (sets.select(home.alias("home"), "set_id", "size", "tokens").repartitionByRange("home", "set_id")
                .sortWithinPartitions("home", "set_id"))
        found.append(cut_lineage(near.mapInArrow(_linker(percent, SETS_PER_TREE), "a long, b long")))
    links = found[0].unionAll(found[1]).unionAll(found[2])
    roots = components(links)
    member = (sets.select("set_id", "size", F.explode("prefix").alias("gram"))
              .join(roots, F.col("set_id") == F.col("node"), "left")
              .select("gram", "set_id", "size", F.coalesce("root", "set_id").alias("root")))
    open_grams = (member.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("who"),
                                             F.min("root").alias("low"), F.max("root").alias("high"),
                                             F.min("size").alias("least"), F.max("size").alias("most"))
                  # Two sets of too different sizes cannot be similar.
                  .where("low < high").where((F.col("n") > 2) | (100 * F.col("least") >= percent * F.col("most")))
                  .groupBy("n", "who").agg(F.min("gram").alias("gram"))
                  .select("gram", F.ceil(F.col("n") * 2 / SETS_PER_TREE).alias("blocks")))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    # A block meets every block, itself included, in the tree named by the pair.
    other = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                                  lambda k: F.struct(F.least(k, "block").alias("x"), F.greatest(k, "block").alias("y"))))
    rest = (member.join(open_grams, "gram").withColumn("block", block).select("gram", "set_id", other.alias("pair"))
            .select(F.xxhash64("gram", "pair.x", "pair.y").alias("home"), "set_id")
            .join(sets.select("set_id", "size", "tokens"), "set_id").select("home", "set_id", "size", "tokens")
            .repartition("home").sortWithinPartitions("home"))
    return links.unionAll(cut_lineage(rest.mapInArrow(_linker(percent), "a long, b long")))


def _placed(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, text_hash, n_shingles and the root of the near-duplicate group of every row."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    described, sets = _ordered_sets(docs, width, percent, max(1, round(size / BYTES_PER_PART)))
    roots = components(_links(sets, percent))
    return (described.join(roots, F.col("set_id") == F.col("node"), "left")
            .withColumn("root", F.coalesce("root", "set_id")).drop("node"))


def duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, n_shingles and component_id.

    Two documents are linked if their sets of word n-grams have a Jaccard
    similarity of at least ``percent`` per cent; component_id is the smallest
    doc_id that links reach. Equal texts always are in one group. Documents
    without words have no n-grams and are alone. Rows with the same doc_id are
    judged by their own texts.
    """
    placed = _placed(docs, width, percent)
    named = placed.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    return (placed.join(named, "root", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id")))


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document, with all its columns, of each near-duplicate group: that with
    the smallest doc_id, a null one last. Documents without words all stay.

    Rows are told apart by doc_id and text, so a doc_id that occurs twice costs no
    text of its own. Of rows equal in both, one stays."""
    placed = _placed(docs, width, percent).where("n_shingles > 0")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    rows = placed.groupBy("root", row.alias("row")).agg(F.count(F.lit(1)).alias("copies"))
    first = rows.groupBy("root").agg(F.min("row").alias("first"))
    # What goes, and what stays but stands there several times.
    marked = cut_lineage(rows.join(first, "root").withColumn("goes", F.col("row") != F.col("first"))
                         .where("goes or copies > 1").select("row.doc_id", "row.text_hash", "goes"))

    def matching(chosen: DataFrame, how: str) -> DataFrame:
        same = docs["doc_id"].eqNullSafe(chosen["doc_id"]) & (F.xxhash64(docs["text"]) == chosen["text_hash"])
        # Few rows go to every executor, so that the texts need not be shuffled.
        return docs.join(F.broadcast(chosen) if chosen.count() <= MOST_BROADCAST_IDS else chosen, same, how)

    repeated = marked.where("not goes")
    if repeated.isEmpty():
        return matching(marked, "left_anti")
    once = matching(repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return matching(marked, "left_anti").unionAll(once)
