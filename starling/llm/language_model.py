"""Language-model scores from a hierarchical Pitman-Yor process.

Every word that another word can follow is a restaurant whose customers are the
words seen after it. Each table it opens sends a customer to the restaurant
without context, the parent that all share. Every word is a dish of its own, and
the parent opens one table for each.

Seatings are sampled by Gibbs sweeps over groups of restaurants. Given the
parent's distribution and one gamma variable for each restaurant, the numbers of
tables of all word pairs are independent, so groups only exchange table counts.
"""

from __future__ import annotations

import gc
import pickle
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.batches import by_size
from starling.operators.lineage import cut_lineage, release

# Of the parent and of the restaurants with a context.
DISCOUNT = (0.5, 0.8)
STRENGTH = (5.0, 1.0)
# Tokens whose pairs are counted in one group.
TOKENS_PER_GROUP = 4_000_000
# Up to this count, numbers of tables are drawn from their exact distribution.
EXACT_COUNT = 255
MIX = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: bytes | None) -> list[bytes]:
    return text.lower().split() if text else []


def pack(*arrays: np.ndarray) -> bytes:
    """Compressed arrays. Numbers made ``small`` go by the place of their bytes: first
    all lowest bytes, last all highest, which have little to say."""
    parts = []
    for a in arrays:
        data = a.view(np.uint8).reshape(-1, a.itemsize).T if a.dtype.kind == "u" else a
        parts.append((a.dtype.str, a.nbytes, pa.compress(data.tobytes(), "zstd", asbytes=True)))
    return pickle.dumps(parts)


def unpack(blob: bytes) -> list[np.ndarray]:
    arrays = []
    for kind, size, data in pickle.loads(blob):
        a, width = np.frombuffer(pa.decompress(data, size, "zstd", asbytes=True), np.uint8), np.dtype(kind).itemsize
        arrays.append((a.reshape(width, -1).T.copy().reshape(-1) if np.dtype(kind).kind == "u" else a).view(kind))
    return arrays


def small(numbers: np.ndarray) -> np.ndarray:
    """Whole numbers from 0 on in as few bytes as the largest needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


def group_of(keys: np.ndarray, groups: int) -> np.ndarray:
    return ((keys.view(np.uint64) * MIX >> np.uint64(33)) % np.uint64(groups)).astype(np.int64)


def log_stirling(most: int, discount: float) -> np.ndarray:
    """Logarithms of the generalised Stirling numbers: the weight of all ways to
    seat n customers (row) at t tables (column)."""
    table = np.full((most + 1, most + 1), -np.inf)
    table[0, 0] = 0.0
    for n in range(most):
        stay = np.maximum(n - discount * np.arange(most + 1), 0.0)
        with np.errstate(divide="ignore"):
            table[n + 1] = np.logaddexp(table[n] + np.log(stay), np.append(-np.inf, table[n, :-1]))
    return table


def draw_tables(count: np.ndarray, rate: np.ndarray, stirling: np.ndarray, discount: float,
                rng: np.random.Generator) -> np.ndarray:
    """The number of tables of each dish, with probability in proportion to
    rate ** tables times the Stirling number of its count and tables.

    Counts beyond the Stirling table get the normal limit of that distribution.
    """
    tables = np.ones(len(count), np.int64)
    order = np.argsort(count, kind="stable")
    value, start = np.unique(count[order], return_index=True)
    for n, a, b in zip(value.tolist(), start, [*start[1:], len(count)]):
        if n < 2 or n >= len(stirling):
            continue
        number = np.arange(1, n + 1)
        step = max(1, 500_000 // n)
        for low in range(a, b, step):
            here = order[low:min(b, low + step)]
            weight = np.log(rate[here])[:, None] * number + stirling[n, 1:n + 1]
            weight = np.exp(weight - weight.max(axis=1, keepdims=True)).cumsum(axis=1)
            tables[here] = 1 + (weight[:, :-1] < rng.random(len(here))[:, None] * weight[:, -1:]).sum(axis=1)
    large = np.flatnonzero(count >= len(stirling))
    if len(large):
        n, mean, var = count[large], *table_moments(count[large], rate[large], discount)
        tables[large] = np.clip(np.rint(rng.normal(mean, np.sqrt(var))), 1, n)
    return tables


def table_moments(count: np.ndarray, rate: np.ndarray, discount: float) -> tuple[np.ndarray, np.ndarray]:
    """Mean and variance of the number of tables of large counts: tables come as
    a Poisson process, tilted so that their customers add up to the count."""
    tables = rate / discount
    low, high = np.full(len(count), -200.0), np.zeros(len(count))
    for _ in range(60):
        middle = (low + high) / 2
        over = np.log(rate) + np.log(-np.expm1(middle)) + (discount - 1) * middle > np.log(count)
        low, high = np.where(over, middle, low), np.where(over, high, middle)
    left = np.exp(low)
    mean = -tables * np.expm1(discount * low)
    spread = count * (1 + (1 - discount) * (1 - left) / left)
    return mean + 1 - left ** discount, np.maximum(mean - count * (count / spread), 0.0)


def _chunks(docs: DataFrame, folds: int, held_out: int) -> DataFrame:
    """Slices of documents as numbers of their own distinct words. The empty word
    ends each text and so stands before the next one."""
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_ids array<{key}>, held_out array<boolean>, n_tokens array<long>, tokens binary, words binary"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, 1, 12 << 20):
                held = [d is not None and zlib.crc32(d.encode()) % folds == held_out for d in part.column(2).to_pylist()]
                position, token, sizes = {b"": 0}, [], []
                for text in part.column(1):
                    words = split_words(text.as_py())
                    token.append(np.fromiter((position.setdefault(w, len(position)) for w in words), np.uint32, len(words)))
                    token.append(np.zeros(1, np.uint32))
                    sizes.append(len(words) + 1)
                keys = np.fromiter(map(xxhash.xxh3_64_intdigest, position), np.uint64, len(position)).view(np.int64)
                columns = [part.column(0).to_pylist(), held, sizes, pack(small(np.concatenate(token))), pack(keys)]
                types = [pa.list_(part.column(0).type), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(columns, types)],
                                                 names=[c.split()[0] for c in schema.split(", ")])

    text = F.col("text").cast("binary")
    return docs.select("doc_id", text.alias("text"), F.col("doc_id").cast("string").alias("key")).mapInArrow(digest, schema)


class Dealer:
    """Deals word pairs to groups by their first word. Those of a word in ``hot``
    (sorted keys) are spread over as many groups as ``spread`` says."""

    def __init__(self, groups: int, hot: np.ndarray, spread: np.ndarray):
        self.groups, self.hot, self.spread = groups, hot, spread

    def pairs(self, token: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        """First and second word of the distinct pairs, by group; the groups'
        bounds; and each token's pair."""
        token = token.astype(np.int64)
        distinct, back = np.unique(np.append(0, token[:-1]) * len(keys) + token, return_inverse=True)
        first, second = np.divmod(distinct, len(keys))
        spread = np.ones(len(keys), np.int64)
        if len(self.hot):
            at = np.minimum(np.searchsorted(self.hot, keys), len(self.hot) - 1)
            spread = np.where(self.hot[at] == keys, self.spread[at], 1)
        group = (group_of(keys, self.groups)[first] + group_of(keys, 1 << 30)[second] % spread[first]) % self.groups
        order = np.argsort(group, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return first[order], second[order], np.searchsorted(group[order], np.arange(self.groups + 1)), place[back]


def _dealer(chunks: DataFrame) -> Dealer:
    """Groups for all tokens, with the words that would fill much of one spread."""
    total = chunks.select(F.explode("n_tokens").alias("n")).agg(F.sum("n")).first()[0] or 0
    most = TOKENS_PER_GROUP // 8

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A word with a share of all tokens has that share of some slice."""
        for batch in batches:
            for tokens, words in zip(*(c.to_pylist() for c in batch.columns)):
                (token,), (keys,) = unpack(tokens), unpack(words)
                count = np.bincount(token, minlength=len(keys))
                often = count * total >= most / 8 * len(token)
                yield pa.RecordBatch.from_arrays([pa.array(keys[often]), pa.array(count[often])], names=["key", "n"])

    hot = (chunks.select("tokens", "words").mapInArrow(frequent, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
           .where(F.col("n") > most).orderBy("key").toPandas())
    return Dealer(max(1, -(-total // TOKENS_PER_GROUP)), hot["key"].to_numpy(np.int64), -(-hot["n"].to_numpy(np.int64) // most))


def _free_disk(spark: SparkSession) -> None:
    """Spark deletes the shuffle files of earlier steps only once the driver has
    collected its garbage, which can be long after."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


BLOBS = "kind string, home long, source long, data binary"


def _rows(rows: list[tuple[str, int, int, bytes]]) -> pa.Table:
    columns = zip(*rows) if rows else ((),) * 4
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.binary())
    return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names=["kind", "home", "source", "data"])


def _gather(chunks: DataFrame, dealer: Dealer) -> DataFrame:
    """Counts of all word pairs outside the held-out fold, by group.

    ``seats`` are the pairs seen repeatedly, whose tables are to be sampled;
    ``once`` tells each group of words in how many pairs seen once they are
    second; ``words`` are the first words; ``slice`` has the pair of each row
    that a slice sent: 0 if never seen, 1 if once, else its seat plus 2.
    """
    groups = dealer.groups

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, held, sizes, tokens, words in zip(*(c.to_pylist() for c in batch.columns)):
                (token,), (keys,) = unpack(tokens), unpack(words)
                first, second, bounds, pair = dealer.pairs(token, keys)
                seen = np.bincount(pair, np.repeat(~np.array(held), sizes), len(first)).astype(np.int64)
                for k in np.flatnonzero(np.diff(bounds)).tolist():
                    a, b = bounds[k], bounds[k + 1]
                    own, run = np.unique(first[a:b], return_counts=True)
                    data = pack(keys[own], small(run), keys[second[a:b]], small(seen[a:b]))
                    yield from _rows([("pairs", k, chunk, data)]).to_batches()

    def gather(table: pa.Table) -> pa.Table:
        home, sources = table["home"][0].as_py(), table["source"].to_pylist()
        parts = [unpack(data.as_py()) for data in table["data"]]
        lengths = [len(part[2]) for part in parts]
        own, run, second, seen = (np.concatenate(x) for x in zip(*parts))
        words, at = np.unique(own, return_inverse=True)
        at = np.repeat(at.astype(np.uint32), run)
        mixed = (words.view(np.uint64) * MIX)[at] + second.view(np.uint64)
        _, one, back = np.unique(mixed, return_index=True, return_inverse=True)
        count = np.bincount(back, seen).astype(np.int64)
        first, second = at[one], second[one]
        many = np.flatnonzero(count > 1)
        many = many[np.argsort(first[many], kind="stable")]
        code = np.minimum(count, 1)
        code[many] = np.arange(len(many)) + 2
        rows, cuts = [], np.cumsum([0, *lengths])
        for source, a, b in zip(sources, cuts, cuts[1:]):
            rows.append(("slice", home, source, pack(small(code[back[a:b]]))))
        once, times = np.unique(second[count == 1], return_counts=True)
        dish, which = np.unique(second[many], return_inverse=True)
        order = np.argsort(group_of(dish, groups), kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        dish = dish[order]
        alone = np.bincount(first[count == 1], minlength=len(words))
        rows.append(("words", home, home, pack(words, small(np.bincount(first, count, len(words)).astype(np.int64)),
                                               small(alone), once, small(times))))
        hot = np.flatnonzero(np.isin(words, dealer.hot))
        rows.append(("seats", home, home, pack(small(first[many]), small(place[which]), small(count[many]),
                                               np.ones(len(many), np.uint8), np.zeros(len(many), np.uint8), dish, small(alone),
                                               hot, words[hot])))
        for keys, number, kind in ((once, times, "once"), (dish, np.zeros(len(dish), np.int64), "asked")):
            by_group, bounds = _by_group(keys, groups)
            rows += [(kind, k, home, pack(keys[by_group[a:b]], small(number[by_group[a:b]])))
                     for k, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
        return _rows(rows)

    pairs = chunks.select("chunk", "held_out", "n_tokens", "tokens", "words").mapInArrow(deal, BLOBS)
    return cut_lineage(pairs.groupBy("home").applyInArrow(gather, BLOBS))


def _by_group(keys: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of keys by their group, and the groups' bounds in it."""
    group = group_of(keys, groups)
    order = np.argsort(group, kind="stable")
    return order, np.searchsorted(group[order], np.arange(groups + 1))


def _in_order(table: pa.Table) -> list[list[np.ndarray]]:
    return [unpack(row["data"]) for row in sorted(table.to_pylist(), key=lambda row: row["source"])]


def _hot_tables(seats: DataFrame) -> dict[int, int]:
    """Tables in the restaurants that are spread over groups."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0).to_pylist():
                first, _, _, tables, _, _, alone, hot, keys = unpack(data)
                total = alone + np.bincount(first, tables, len(alone))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(total[hot].astype(np.int64))], names=["key", "n"])

    rows = seats.select("data").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).collect()
    return {row["key"]: row["n"] for row in rows}


def _sample(gathered: DataFrame, dealer: Dealer, sweeps: int, burn_in: int, seed: int) -> DataFrame:
    """Seats with the sum of their tables over the sweeps after ``burn_in``."""
    groups = dealer.groups

    def merge(table: pa.Table) -> pa.Table:
        """The words of a group that seats ask for, with their tables from pairs
        seen once, and how many tables and words the others have."""
        rows = [(row["kind"], *unpack(row["data"])) for row in table.to_pylist()]
        asked = np.unique(np.concatenate([np.empty(0, np.int64), *(r[1] for r in rows if r[0] == "asked")]))
        keys, number = (np.concatenate([np.empty(0, np.int64), *(r[i] for r in rows if r[0] == "once")]) for i in (1, 2))
        known = np.isin(keys, asked)
        tables = np.bincount(np.searchsorted(asked, keys[known]), number[known], len(asked)).astype(np.int64)
        return _rows([("known", table["home"][0].as_py(), -1, pack(asked, small(tables), number[~known].sum(keepdims=True)))])

    known = cut_lineage(gathered.where("kind IN ('once', 'asked')").groupBy("home").applyInArrow(merge, BLOBS))
    seats = cut_lineage(gathered.where("kind = 'seats'"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, second, _, tables, _, dish, *_ = unpack(row["data"])
                number = np.bincount(second, tables, len(dish)).astype(np.int64)
                _, bounds = _by_group(dish, groups)
                yield from _rows([("tables", k, row["home"], pack(dish[a:b], small(number[a:b])))
                                  for k, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]).to_batches()

    for sweep in range(sweeps):
        hot_tables = _hot_tables(seats) if len(dealer.hot) else {}

        def weigh(table: pa.Table) -> pa.Table:
            """Draw the parent's distribution, up to its sum over all groups."""
            home, rows = table["home"][0].as_py(), _in_order(table)
            rng = np.random.default_rng([seed, sweep, 0, home])
            asked, tables, others = rows[0]
            at = [np.searchsorted(asked, dish) for dish, _ in rows[1:]]
            tables = tables.astype(np.float64)
            for place, (_, number) in zip(at, rows[1:]):
                tables[place] += number
            mass = rng.gamma(tables - DISCOUNT[0])
            # The other words, and those never seen.
            rest = others[0] + DISCOUNT[0] * len(asked) + STRENGTH[0] / groups
            total = np.array([mass.sum() + rng.gamma(rest)])
            sources = dict(zip(sorted(s for s in table["source"].to_pylist() if s >= 0), at))
            mass, none = mass.astype(np.float32), np.empty(0, np.int64)
            return _rows([("mass", k, home, pack(mass[sources.get(k, none)], total)) for k in range(groups)])

        def seat(one: pa.Table, masses: pa.Table) -> pa.Table:
            if not one.num_rows:
                return _rows([])
            home = one["home"][0].as_py()
            first, second, count, tables, summed, dish, alone, hot, keys = unpack(one["data"][0].as_py())
            mass, total = (np.concatenate(x) for x in zip(*_in_order(masses)))
            rng = np.random.default_rng([seed, sweep, 1, home])
            shape = STRENGTH[1] / DISCOUNT[1]
            scale = rng.gamma(shape + alone + np.bincount(first, tables, len(alone)))
            for at, key in zip(hot.tolist(), keys.tolist()):
                # The same in every group that has a part of this restaurant.
                scale[at] = np.random.default_rng([seed, sweep, 2, key % (1 << 64)]).gamma(shape + hot_tables[key])
            rate = DISCOUNT[1] * scale[first] * np.maximum(mass / total.sum(), 1e-300)[second]
            tables = draw_tables(count, rate, log_stirling(EXACT_COUNT, DISCOUNT[1]), DISCOUNT[1], rng)
            summed = summed + tables if sweep >= burn_in else summed
            return _rows([("seats", home, home, pack(first, second, count, small(tables), small(summed), dish, alone, hot, keys))])

        masses = known.unionAll(seats.mapInArrow(send, BLOBS)).groupBy("home").applyInArrow(weigh, BLOBS)
        before, seats = seats, cut_lineage(seats.groupBy("home").cogroup(masses.groupBy("home")).applyInArrow(seat, BLOBS))
        release(before)
        del masses, before
        _free_disk(seats.sparkSession)
    release(known)
    return seats


def _answer(chunks: DataFrame, gathered: DataFrame, seats: DataFrame, groups: int, kept: int) -> DataFrame:
    """For each slice (home), the customers less discounts of its pairs, kind
    ``pairs``, and the counts of its words, kind ``words``; and kind ``total``.
    ``gathered`` and ``seats`` are released."""

    def share(table: pa.Table, one: pa.Table) -> pa.Table:
        home = table["home"][0].as_py()
        first, second, count, _, summed, dish, *_ = unpack(one["data"][0].as_py())
        tables = summed / kept
        left = np.concatenate([[0.0, 1.0 - DISCOUNT[1]], count - DISCOUNT[1] * tables]).astype(np.float32)
        rows = []
        for row in table.to_pylist():
            if row["kind"] == "slice":
                rows.append(("pairs", row["source"], home, pack(left[unpack(row["data"])[0]])))
                continue
            words, customers, alone, once, times = unpack(row["data"])
            keys, at = np.unique(np.concatenate([words, once, dish]), return_inverse=True)
            a, b = len(words), len(words) + len(once)
            customers = np.bincount(at[:a], customers, len(keys))
            own = np.bincount(at[:a], alone + np.bincount(first, tables, a), len(keys))
            sent = np.bincount(at[a:], np.append(times, np.bincount(second, tables, len(dish))), len(keys))
            order, bounds = _by_group(keys, groups)
            for k, (x, y) in enumerate(zip(bounds, bounds[1:])):
                here = order[x:y]
                rows.append(("count", k, -1, pack(keys[here], customers[here], own[here], sent[here])))
        return _rows(rows)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, words in zip(*(c.to_pylist() for c in batch.columns)):
                (keys,) = unpack(words)
                order, bounds = _by_group(keys, groups)
                yield from _rows([("ask", k, chunk, pack(keys[order[a:b]])) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))
                                  if b > a]).to_batches()

    def count(table: pa.Table) -> pa.Table:
        home, rows = table["home"][0].as_py(), table.to_pylist()
        parts = [unpack(row["data"]) for row in rows if row["kind"] == "count"]
        keys, *numbers = (np.concatenate(x) for x in zip(*parts)) if parts else (np.empty(0, np.int64), *[np.empty(0)] * 3)
        keys, at = np.unique(keys, return_inverse=True)
        numbers = [np.append(np.bincount(at, x, len(keys)), 0.0) for x in numbers]
        out = [("total", -1, home, pack(np.array([numbers[0].sum(), (numbers[0] > 0).sum(), numbers[2].sum()])))]
        for row in rows:
            if row["kind"] == "ask":
                (asked,) = unpack(row["data"])
                at = np.searchsorted(keys, asked)
                at = np.where(np.append(keys, 0)[at] == asked, at, len(keys))
                out.append(("words", row["source"], home, pack(small(numbers[0][at]), *(x[at].astype(np.float32) for x in numbers[1:]))))
        return _rows(out)

    shares = cut_lineage(gathered.where("kind IN ('slice', 'words')").groupBy("home").cogroup(seats.groupBy("home"))
                         .applyInArrow(share, BLOBS))
    release(gathered)
    release(seats)
    _free_disk(chunks.sparkSession)
    asked = chunks.select("chunk", "words").mapInArrow(ask, BLOBS)
    counts = shares.where("kind = 'count'").unionAll(asked).groupBy("home").applyInArrow(count, BLOBS)
    return shares.where("kind = 'pairs'").unionAll(cut_lineage(counts))


def predictive(left: np.ndarray, customers: np.ndarray, own: np.ndarray, sent: np.ndarray, all_sent: float,
               distinct: float) -> np.ndarray:
    """Probability of a word after another: ``left`` are the pair's customers less
    discounts, ``customers`` and ``own`` the first word's customers and tables,
    and ``sent`` the tables that all restaurants have for the second word. Unseen
    words are taken to be as many as the ``distinct`` seen ones."""
    unseen = (STRENGTH[0] + DISCOUNT[0] * distinct) / max(1.0, distinct)
    parent = np.where(sent > 0, sent - DISCOUNT[0], unseen) / (all_sent + STRENGTH[0])
    return (left + (STRENGTH[1] + DISCOUNT[1] * own) * parent) / (customers + STRENGTH[1])


def score_texts(docs: DataFrame, folds: int = 7, held_out: int = 2, sweeps: int = 8, burn_in: int = 4,
                seed: int = 0) -> DataFrame:
    """Log10 probability of every document under the model and under a plain
    unigram model, both learned outside one fold.

    A document is held out if the CRC-32 of its doc_id as text leaves the
    remainder ``held_out``. Tokens are its words, A-Z in lower case, and one end.
    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (sum of log10((count + 1) / (train_tokens + distinct
    + 1))) and score. Perplexity per token is 10 ** (-score / n_tokens). A null
    text is an empty one; repeated doc_ids are separate rows.

    Every word and every word pair of the training texts is in the model. Slices
    of documents send each distinct pair once to the group that counts it, and
    groups answer in the same order, so frequent pairs are not hot keys.
    """
    chunks = cut_lineage(_chunks(docs, folds, held_out).withColumn("chunk", F.monotonically_increasing_id()))
    dealer = _dealer(chunks)
    gathered = _gather(chunks, dealer)
    _free_disk(docs.sparkSession)
    answers = _answer(chunks, gathered, _sample(gathered, dealer, sweeps, burn_in, seed), dealer.groups, sweeps - burn_in)
    del gathered
    _free_disk(docs.sparkSession)
    totals = [unpack(row["data"])[0] for row in answers.where("kind = 'total'").select("data").collect()]
    tokens, distinct, all_sent = np.sum(totals, axis=0).tolist() if totals else (0.0, 0.0, 0.0)
    kind = chunks.schema["doc_ids"].dataType.elementType.simpleString()
    result = (f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
              "score double")

    def combine(chunk: pa.Table, answer: pa.Table) -> pa.Table:
        one = {name: chunk[name].combine_chunks()[0] for name in chunk.column_names}
        (token,), (keys,) = unpack(one["tokens"].as_py()), unpack(one["words"].as_py())
        left, = (np.concatenate(x) for x in zip(*_in_order(answer.filter(pc.equal(answer["kind"], "pairs")))))
        numbers = (np.concatenate(x) for x in zip(*_in_order(answer.filter(pc.equal(answer["kind"], "words")))))
        order, _ = _by_group(keys, dealer.groups)
        place = np.argsort(order)
        customers, own, sent = (x[place] for x in numbers)
        first, second, _, pair = dealer.pairs(token, keys)
        score = np.log10(predictive(left, customers[first], own[first], sent[second], all_sent, distinct))
        sizes = one["doc_ids"].values, one["held_out"].values, one["n_tokens"].values
        n = sizes[2].to_numpy()
        doc = np.repeat(np.arange(len(n)), n)
        total = lambda of_token: np.bincount(doc, of_token, len(n))
        base = total(np.log10(customers + 1.0)[token]) - n * np.log10(tokens + distinct + 1.0)
        columns = [*sizes, pa.array(total((customers > 0)[token]).astype(np.int64)), pa.array(np.full(len(n), int(tokens))),
                   pa.array(base), pa.array(total(score[pair]))]
        return pa.table(columns, names=[c.split()[0] for c in result.split(", ")])

    return (chunks.groupBy("chunk").cogroup(answers.where("home >= 0").groupBy("home")).applyInArrow(combine, result))
