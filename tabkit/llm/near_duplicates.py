"""Near-duplicate documents by an LSH forest over MinHash signatures.

Texts are sets of five-word shingles.  Each of several sorted orders arranges their
signatures by a different run of hashes, so texts with long common prefixes stand side
by side.  Neighbours are candidates: in sparse regions any common prefix will do, in
dense ones it must be longer.  Candidates that the whole signatures support are compared
on their full shingle sets, and the links that hold are joined to components.

Texts that share a prefix with more others than a look ahead covers are a crowd.  Edited
copies of one original are like it but not like each other, so each member of a crowd is
compared with every other that isn't in its group yet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import smallest_reachable, with_more_links
from .sieve import sieve
from .tables import written
from .words import GRAPHIC, bounded, mixed, split_words, windows

SHINGLE = 5
ORDERS, DEPTH = 12, 6
#: How many places ahead a text looks for candidates in each order.
REACH = 6
#: Texts and shingles in one block of a crowd; blocks are compared in tasks of their own.
BLOCK, BLOCK_SHINGLES = 512, 1 << 20
_HASHES = ORDERS * DEPTH
_FACTORS = np.random.default_rng(5).integers(1, 2**63, _HASHES, dtype=np.uint64) | np.uint64(1)


def _shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, sorted, on end, and the bounds of each set."""
    words = split_words(texts, GRAPHIC, lower=True)
    hashes, whole = windows(words, SHINGLE)
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    sets, sizes = [np.zeros(0, np.uint64)], [0]
    starts = np.searchsorted(text[whole], np.arange(len(texts) + 1))
    full = hashes[whole]
    for i in range(len(texts)):
        lo, hi = words.bounds[i], words.bounds[i + 1]
        if 0 < hi - lo < SHINGLE:
            one = np.uint64(hi - lo)
            for h in words.hashes[lo:hi]:
                one = mixed(np.array([one ^ h]))[0]
            found = np.array([one])
        else:
            found = np.unique(full[starts[i] : starts[i + 1]])
        sets.append(found)
        sizes.append(len(found))
    return np.concatenate(sets), np.cumsum(sizes)


def _sign(batches):
    for batch in bounded(batches, max_bytes=2 << 20):
        shingles, bounds = _shingle_sets(batch.column("text"))
        size = np.diff(bounds)
        some = size > 0
        signature = np.zeros((len(size), _HASHES), np.uint32)
        prints = np.zeros((2, len(size)), np.uint64)
        if some.any():
            at = bounds[:-1][some]
            for k, factor in enumerate(_FACTORS):
                signature[some, k] = np.minimum.reduceat(shingles * factor, at) >> np.uint64(32)
            prints[0, some] = np.add.reduceat(mixed(shingles), at)
            prints[1, some] = np.add.reduceat(mixed(shingles + np.uint64(1)), at)
        rows = signature.astype(">u4").view(np.uint8).reshape(len(size), -1)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(size.astype(np.int64)),
                pa.array(prints[0].view(np.int64)),
                pa.array(prints[1].view(np.int64)),
                pa.array([r.tobytes() for r in rows], pa.binary()),
            ],
            names=["doc_id", "n_shingles", "print_a", "print_b", "signature"],
        )


def _orders(batches):
    """Each signature once per order, with its hashes turned so that the order's come
    first, and one byte of every hash for estimates."""
    for batch in batches:
        rows = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, 4 * _HASHES)
        brief = [r.tobytes() for r in np.ascontiguousarray(rows[:, 3::4])]
        for k in range(ORDERS):
            key = np.ascontiguousarray(rows[:, 4 * DEPTH * k : 4 * DEPTH * (k + 1)])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(rows), k, np.int32)),
                    pa.array([r.tobytes() for r in key], pa.binary()),
                    batch.column("doc_id"),
                    batch.column("n_shingles"),
                    pa.array(brief, pa.binary()),
                ],
                names=["tree", "key", "doc_id", "n_shingles", "brief"],
            )


def _found(a=(), b=None, agreeing=None, crowd=None, n_shingles=None) -> pa.RecordBatch:
    """Candidate pairs, or members of crowds."""
    columns = {"a": (a, pa.int64()), "b": (b, pa.int64()), "agreeing": (agreeing, pa.int32()), "crowd": (crowd, pa.int64()), "n_shingles": (n_shingles, pa.int64())}
    return pa.RecordBatch.from_arrays(
        [pa.nulls(len(a), kind) if x is None else pa.array(x).cast(kind) for x, kind in columns.values()], names=list(columns)
    )


def _central(brief: np.ndarray) -> int:
    """The signature that agrees most with the commonest value of each hash."""
    counts = np.bincount((brief + 256 * np.arange(_HASHES)).ravel(), minlength=256 * _HASHES)
    return int((brief == counts.reshape(_HASHES, 256).argmax(1)).sum(1).argmax())


def _neighbours(threshold: float):
    """Candidate pairs of one sorted run, whose last rows are kept for the next batch,
    and the members of crowds.  Runs at either end may go on elsewhere, so they count as
    crowds whatever their length."""
    # six standard errors below the threshold: a pair above it is never passed over
    agree = _HASHES * threshold - 6 * np.sqrt(_HASHES * threshold * (1 - threshold))

    def pairs(batches):
        held = edge = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([*([held] if held is not None else []), batch]).combine_chunks()
            old = held.num_rows if held is not None else 0
            n = table.num_rows
            tree = table["tree"].to_numpy()
            size = table["n_shingles"].to_numpy()
            doc = table["doc_id"].to_numpy()
            key = np.frombuffer(b"".join(table["key"].to_pylist()), ">u4").reshape(n, DEPTH)
            brief = np.frombuffer(b"".join(table["brief"].to_pylist()), np.uint8).reshape(n, _HASHES)
            left, right, agreeing = ([np.zeros(0, np.int64)] for _ in range(3))
            dense = np.zeros(n, bool)
            if n > REACH:  # more texts share the first hash than a look ahead covers
                dense[:-REACH] = (tree[:-REACH] == tree[REACH:]) & (key[:-REACH, 0] == key[REACH:, 0])
            for step in range(1, min(REACH, n - 1) + 1):
                i = np.arange(max(0, old - step), n - step)
                j = i + step
                near = (tree[i] == tree[j]) & (key[i, 0] == key[j, 0])
                near &= (step == 1) | ~dense[i] | (key[i, 1] == key[j, 1])
                near &= np.minimum(size[i], size[j]) >= threshold * np.maximum(size[i], size[j])
                i, j = i[near], j[near]
                equal = (brief[i] == brief[j]).sum(1)
                alike = equal >= agree
                agreeing.append(equal[alike])
                left.append(doc[i[alike]])
                right.append(doc[j[alike]])
            prefix = (key[:, 0].astype(np.int64) << 32 | key[:, 1]) ^ tree
            edge = prefix[0] if edge is None else edge
            crowded = prefix == edge
            full = prefix[:-REACH] == prefix[REACH:]
            for step in range(REACH + 1 if n > REACH else 0):
                crowded[step : step + len(full)] |= full
            members = np.flatnonzero(crowded)
            for run in np.split(members, np.flatnonzero(np.diff(prefix[members])) + 1):
                if len(run) > REACH:  # an original, if there is one, joins most of its copies
                    centre = run[_central(brief[run])]
                    equal = (brief[run] == brief[centre]).sum(1)
                    alike = (equal >= agree) & (run != centre)
                    agreeing.append(equal[alike])
                    left.append(doc[run[alike]])
                    right.append(np.full(alike.sum(), doc[centre]))
            a, b = np.concatenate(left), np.concatenate(right)
            yield _found(np.minimum(a, b), np.maximum(a, b), np.concatenate(agreeing))
            yield _found(doc[members], crowd=prefix[members], n_shingles=size[members])
            held = table.slice(max(0, n - REACH)).combine_chunks().to_batches()[0]
            last = prefix[-REACH:] == prefix[-1]
            end = _found(doc[-REACH:][last], crowd=prefix[-REACH:][last], n_shingles=size[-REACH:][last])
        if held is not None:
            yield end

    return pairs


def _confirm(threshold: float):
    """Pairs whose shingle sets are similar enough; compared in whole numbers."""
    percent = round(100 * threshold)

    def confirm(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                common = len(a) + len(b) - len(np.union1d(a, b))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def _common(sets: list[np.ndarray], left: np.ndarray) -> np.ndarray:
    """How many shingles each of the ``left`` sets shares with each of the others."""
    text = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    n = shingle.max() + 1
    shared = (np.bincount(shingle[left[text]], minlength=n) > 0) & (np.bincount(shingle[~left[text]], minlength=n) > 0)
    text, shingle = text[shared[shingle]], (np.cumsum(shared) - 1)[shingle[shared[shingle]]]
    order = np.argsort(shingle, kind="stable")
    text, shingle = text[order], shingle[order]
    common = np.zeros((left.sum(), (~left).sum()), np.int64)
    width = 4096
    for lo in range(0, int(shared.sum()), width):
        part = slice(*np.searchsorted(shingle, [lo, lo + width]))
        has = np.zeros((len(sets), width), np.float32)
        has[text[part], shingle[part] - lo] = 1
        common += (has[left] @ has[~left].T).astype(np.int64)
    return common


def _across(threshold: float):
    """Links between two blocks of a crowd that join groups."""
    percent = round(100 * threshold)

    def links(table: pa.Table) -> pa.Table:
        left = table["outside"].to_numpy()
        found = []
        if left.any() and not left.all():
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
            size = np.array([len(x) for x in sets])
            doc, group = table["doc_id"].to_numpy(), table["component"].to_numpy()
            common = _common(sets, left)
            alike = 100 * common >= percent * (size[left][:, None] + size[~left] - common)
            alike &= group[left][:, None] != group[~left]
            above: dict[int, int] = {}

            def top(x: int) -> int:
                while x in above:
                    above[x] = x = above.get(above[x], above[x])
                return x

            for i, j in zip(*(x.tolist() for x in np.nonzero(alike))):
                a, b = top(int(group[left][i])), top(int(group[~left][j]))
                if a != b:
                    above[a] = b
                    found.append((int(doc[left][i]), int(doc[~left][j])))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return links


def _crowd_links(crowds: DataFrame, groups: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links between texts of one crowd that are in different groups so far.

    Of two such texts one at least is outside the crowd's largest group, so only those
    are compared with all.
    """
    placed = crowds.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    blocks = lambda n, shingles: F.ceil(F.greatest(n / BLOCK, shingles / BLOCK_SHINGLES)).cast("int")
    split = (
        placed.groupBy("crowd", "component")
        .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s"))
        .groupBy("crowd")
        .agg(F.max(F.struct("n", "s", "component")).alias("main"), F.sum("n").alias("n"), F.sum("s").alias("s"))
        .where("n > main.n")
        .select(
            "crowd",
            F.col("main.component").alias("main"),
            blocks(F.col("n") - F.col("main.n"), F.col("s") - F.col("main.s")).alias("rows"),
            blocks(F.col("n"), F.col("s")).alias("columns"),
        )
    )
    placed = placed.join(split, "crowd")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    one = lambda n: F.pmod(F.hash("doc_id"), F.col(n))
    texts = ["crowd", "doc_id", "component"]
    outside = placed.where("component <> main").select(*texts, F.lit(True).alias("outside"), one("rows").alias("row"), every("columns").alias("column"))
    everyone = placed.select(*texts, F.lit(False).alias("outside"), every("rows").alias("row"), one("columns").alias("column"))
    return (
        outside.unionAll(everyone)
        .join(sets, "doc_id")
        .groupBy("crowd", "row", "column")
        .applyInArrow(_across(threshold), "a long, b long")
    )


def _sets(batches):
    for batch in bounded(batches, max_bytes=2 << 20):
        shingles, bounds = _shingle_sets(batch.column("text"))
        sets = [shingles[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])


def link_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    ``docs`` has an integer ``doc_id``, which names one text, and ``text``; other columns
    are ignored.  Two documents are linked if the Jaccard similarity of their shingle
    sets is ``threshold`` or more.  A text of fewer than five words is one shingle; one
    without words, or null, is linked with nothing, and so is a row without an id.

    Returns for every row ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id that links lead to (its own if there are none).

    Texts with equal sets are first merged into one, so groups of copies cost no more
    than one text.  A link is missed only if its two texts share the first two hashes of
    none of the orders and aren't near each other in any: at a similarity of 0.8, five in
    a million.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, print_a long, print_b long, signature binary"
    signed = written(texts.mapInArrow(_sign, schema), "signatures")
    same = ["n_shingles", "print_a", "print_b"]
    classes = written(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("first"), F.first("signature").alias("signature")),
        "classes",
    )
    found = written(
        classes.select(F.col("first").alias("doc_id"), "n_shingles", "signature")
        .mapInArrow(_orders, "tree int, key binary, doc_id long, n_shingles long, brief binary")
        .repartitionByRange("tree", "key", "doc_id")
        .sortWithinPartitions("tree", "key", "doc_id")
        .mapInArrow(_neighbours(threshold), "a long, b long, agreeing int, crowd long, n_shingles long")
        .groupBy("a", "b", "crowd")
        .agg(F.max("agreeing").alias("agreeing"), F.max("n_shingles").alias("n_shingles")),
        "candidates",
    )
    near = found.where("b is not null").select("a", "b", "agreeing")
    crowds = found.where("b is null").select("crowd", F.col("a").alias("doc_id"), "n_shingles")
    ids = found.select(F.col("a").alias("doc_id")).unionAll(near.select(F.col("b").alias("doc_id"))).distinct()
    # few texts have candidates, so the others are left out before the join moves any
    able = texts.where(sieve(ids)(F.col("doc_id")))
    sets = written(able.join(ids, "doc_id").mapInArrow(_sets, "doc_id long, shingles binary").dropDuplicates(["doc_id"]), "shingles")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return (
            pairs.select("a", "b")
            .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
            .mapInArrow(_confirm(threshold), "a long, b long")
        )

    # Each text's likeliest partner first; then only the pairs that would still join groups.
    likeliest = near.groupBy("a").agg(F.max_by("b", F.struct("agreeing", "b")).alias("b"))
    groups = smallest_reachable(written(confirmed(likeliest), "links"))
    of = lambda end: groups.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}"))
    apart = (
        near.join(of("a"), "a", "left")
        .join(of("b"), "b", "left")
        .where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b"))
    )
    groups = with_more_links(groups, written(confirmed(apart), "links"))
    across = written(_crowd_links(crowds, groups, sets, threshold), "links")
    if not across.isEmpty():
        groups = with_more_links(groups, across)
    grouped = classes.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        *(F.col(c).alias(f"_{c}") for c in same), F.coalesce("component", "first").alias("component_id")
    )
    match = [F.col(c) == F.col(f"_{c}") for c in same]
    return signed.join(grouped, match, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and which document of each stays."""
    linked = link_near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), threshold=0.85)
    return linked.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
