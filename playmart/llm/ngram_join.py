"""Similarity join of documents on their word shingles, by parity sketches.

A document's set is its distinct five-word shingles; two documents are linked
when their sets' Jaccard similarity is 0.8 or more. Shingles are compared by
64-bit hashes. The join finds every link in four steps.

1. Documents with equal sets form a class, and only classes go on.
2. A set's shingles are dealt by hash into cells, and each cell keeps the XOR of
   its shingles. A shingle that only one of two sets has changes one cell, so
   the number of unequal cells is never above the symmetric difference, which a
   link bounds by the sizes. By the pigeonhole principle two linked sets then
   share one of their first cells, in any order of the cells. Here those come
   first that are rare in the corpus, by a table of counts of fixed size, so that
   documents with only a common passage between them don't meet. The number of
   cells depends on the larger set's size band.
3. Classes that share such a cell form a group, and one member is its hub. Each
   member is compared with its nearest hub, first by a parity sketch, whose Hamming
   distance is another such bound, then by their texts. A sketch has at least as
   many bits as its set has shingles, as otherwise it can't tell large sets apart.
4. Members outside the group's largest component are compared with all others,
   nearest sketches first, until no pair is left that could be a link.

Groups are dealt out in blocks of bounded size, so a passage or a text that a
large share of documents has in common doesn't end up in one task.

A null text or one without words has an empty set and no link. A text of one to
four words has one shingle, all its words. Repeated rows are copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from playmart.llm.shared import runs
from playmart.operators.components import connected_components
from playmart.session import limit_python_batches, stage

SHINGLE = 5
LEAST_BITS = 1024
BATCH_BYTES = 1 << 22
BLOCK = 512
#: Bytes of text in one bucket of texts to compare.
MEETING_BYTES = 12 << 20
#: Bytes of cell keys in one bucket.
KEY_BYTES = 8 << 20
#: So many ids of texts to compare, at 8 bytes, are sent to every task, which spares sending all texts.
SENT_IDS = 1 << 20
#: Members that one task compares.
TASK_ROWS = 50_000
#: Counters for the keys of all cells, and the parts in which they are added up.
COUNTERS, COUNTER_PARTS = 1 << 18, 256
_MIX, _STEP = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's set, as sorted 64-bit hashes."""
    for lo, hi in runs(pc.fill_null(pc.binary_length(texts), 0), BATCH_BYTES):
        lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.slice(lo, hi - lo), "")))
        coded = lists.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        code = np.fromiter((xxh3_64_intdigest(w) for w in distinct), np.uint64, len(distinct))
        real = np.fromiter(map(bool, distinct), bool, len(distinct))[coded.indices.to_numpy()]
        words = code[coded.indices.to_numpy()][real]
        stops = np.concatenate([[0], np.cumsum(real)])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        windows = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
        for k in range(SHINGLE):
            windows = windows * _STEP + words[k : k + len(windows)]
        windows = _mix(windows)
        for a, b in zip(stops, stops[1:], strict=False):
            if b - a >= SHINGLE:
                yield np.unique(windows[a : b - SHINGLE + 1])
            elif b > a:
                whole = np.array([b - a], np.uint64)
                for k in range(a, b):
                    whole = _mix(whole * _STEP + words[k : k + 1])
                yield whole
            else:
                yield np.zeros(0, np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The parities of a set's shingles by their lowest bits, packed into 64-bit words.

    Half as many bits are those of the two halves added without carry, so sets of different sizes compare.
    """
    bits = max(LEAST_BITS, 1 << (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def most_apart(n: int, m: int) -> int:
    """The largest symmetric difference of linked sets of n and m shingles."""
    return (n + m) // 9


def bands(n: int) -> set[int]:
    """The binary logarithms of the numbers of cells for a set of n shingles."""
    return {n.bit_length() - 1, (n * 5 // 4).bit_length() - 1}


def cell_keys(shingles: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers and keys of the cells that hold shingles, among 2^band cells."""
    cell = shingles >> np.uint64(64 - band) if band else np.zeros(len(shingles), np.uint64)
    starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
    count = np.diff(starts, append=len(shingles)).astype(np.uint64)
    kept = np.bitwise_xor.reduceat(shingles, starts)
    return cell[starts], _mix(kept + cell[starts] * _STEP + np.uint64(band << 8) + count)


def signatures(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The keys of a set's first cells, rare ones first: two linked sets have one in common."""
    n, keys = len(shingles), []
    with np.errstate(over="ignore"):
        for band in bands(n):
            needed = most_apart(n, min(n * 5 // 4, (2 << band) - 1)) + 1
            cell, key = cell_keys(shingles, band)
            key = key[np.lexsort((key, common[key & np.uint64(COUNTERS - 1)]))[:needed]]
            if len(key) < needed:
                empty = np.setdiff1d(np.arange(1 << band, dtype=np.uint64), cell)
                key = np.concatenate([key, np.sort(_mix(empty * _STEP + np.uint64(band << 8)))[: needed - len(key)]])
            keys.append(key)
    return np.concatenate(keys)


def _common_cells(profiles: DataFrame) -> np.ndarray:
    """For each counter, the binary digits of the number of cells that it stands for in the whole corpus."""

    def add(table: pa.Table) -> pa.Table:
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.int64).reshape(table.num_rows, -1).sum(axis=0)
        digits = np.frexp(counts.astype(np.float64))[1].astype(np.uint8)
        return pa.table({"part": table["part"].slice(0, 1), "digits": pa.array([digits.tobytes()])})

    parts = profiles.where("counts is not null").select(F.col("doc_id").alias("part"), "counts")
    common = np.zeros(COUNTERS, np.uint8).reshape(COUNTER_PARTS, -1)
    for row in parts.groupBy("part").applyInArrow(add, "part long, digits binary").collect():
        common[row.part] = np.frombuffer(row.digits, np.uint8)
    return common.ravel()


def _profiles(documents: DataFrame) -> DataFrame:
    """doc_id, n (set size), class (fingerprint of the set) and sketch of every document.

    More rows, with ``counts``, hold each task's counts of cell keys in parts that doc_id numbers.
    """
    names = ["doc_id", "n", "class", "sketch", "counts"]

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            sizes, classes, sketches = [], [], []
            for found in shingle_sets(batch["text"]):
                sizes.append(len(found))
                classes.append(int(_mix(found * _STEP).sum(dtype=np.uint64).view(np.int64)))
                sketches.append(sketch(found))
                for band in bands(len(found)) if len(found) else ():
                    np.add.at(counts, (cell_keys(found, band)[1] & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
            flat = pa.array(np.concatenate([*sketches, np.zeros(0, np.int64)]))
            offsets = pa.array(np.cumsum([0, *map(len, sketches)]).astype(np.int32))
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(classes, pa.int64())]
            unused = pa.nulls(len(sizes), pa.binary())
            yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(offsets, flat), unused], names=names)
        if counts.any():
            parts = [part.tobytes() for part in np.split(counts, COUNTER_PARTS)]
            unused = [pa.nulls(COUNTER_PARTS, t) for t in (pa.int64(), pa.int64(), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([pa.array(range(COUNTER_PARTS)), *unused, pa.array(parts)], names=names)

    return documents.mapInArrow(profile, "doc_id long, n long, class long, sketch array<long>, counts binary")


def _groups(documents: DataFrame, buckets: int, common: np.ndarray) -> DataFrame:
    """group and members: the classes that share a key, each distinct group of two or more.

    Keys travel packed, many to a row; within a run of documents each class
    sends its keys once.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (batch["text"] for batch in batches)
        cut = (t.slice(lo, hi - lo) for t in texts for lo, hi in runs(pc.fill_null(pc.binary_length(t), 0), BATCH_BYTES))
        for some in cut:
            seen: dict[int, np.ndarray] = {}
            for found in shingle_sets(some):
                owner = int(_mix(found * _STEP).sum(dtype=np.uint64).view(np.int64))
                if len(found) and owner not in seen:
                    seen[owner] = signatures(found, common)
            if not seen:
                continue
            keys = np.concatenate(list(seen.values()))
            owners = np.repeat(np.fromiter(seen, np.int64, len(seen)), [len(k) for k in seen.values()])
            bucket = (keys % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            keys, owners, bucket = keys[order], owners[order], bucket[order]
            cuts = np.flatnonzero(np.diff(bucket)) + 1
            parts = zip(np.split(bucket, cuts), np.split(keys, cuts), np.split(owners, cuts), strict=True)
            rows = [(int(b[0]), k.tobytes(), o.tobytes()) for b, k, o in parts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)],
                names=["bucket", "keys", "owners"],
            )

    def meet(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)
        owners = np.frombuffer(b"".join(table["owners"].to_pylist()), np.int64)
        order = np.lexsort((owners, keys))
        keys, owners = keys[order], owners[order]
        new_key = np.concatenate([[True], keys[1:] != keys[:-1]])
        new = new_key | np.concatenate([[True], owners[1:] != owners[:-1]])
        new_key, owners = new_key[new], owners[new]
        starts = np.flatnonzero(new_key)
        sizes = np.diff(starts, append=len(owners))
        group = np.add.reduceat(_mix(owners.view(np.uint64) * _STEP), starts).view(np.int64)
        _, first = np.unique(group, return_index=True)
        first = first[sizes[first] > 1]
        ends = np.cumsum(sizes[first])
        member = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[first] - (ends - sizes[first]), sizes[first])
        offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
        return pa.table(
            {"group": pa.array(group[first]), "members": pa.ListArray.from_arrays(offsets, pa.array(owners[member]))}
        )

    sent = documents.mapInArrow(send, "bucket int, keys binary, owners binary")
    return sent.groupBy("bucket").applyInArrow(meet, "group long, members array<long>").dropDuplicates(["group"])


def _apart(a: str, b: str) -> Column:
    """The Hamming distance of two sketches, of which one may be twice as long."""

    def fitted(long: str, other: str) -> Column:
        half = F.size(other)
        halves = F.zip_with(F.slice(long, 1, half), F.slice(long, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(long) > half, halves).otherwise(F.col(long))

    bits = F.zip_with(fitted(a, b), fitted(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(bits, F.lit(0), lambda total, x: total + x)


def _verified(pairs: DataFrame, classes: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes that are links, by the texts of their first documents.

    Texts are dealt into buckets of bounded size, and pairs go where their two
    buckets meet, so that a text in many pairs travels a few times only.
    """
    of = classes.select("class", "doc_id")
    pairs = stage(pairs.join(of.toDF("a", "doc_a"), "a").join(of.toDF("b", "doc_b"), "b"), "pairs")
    needed = stage(pairs.select(F.explode(F.array("doc_a", "doc_b")).alias("doc_id")).distinct(), "compared-ids")
    if needed.count() <= SENT_IDS:
        needed = F.broadcast(needed)
    texts = stage(documents.join(needed, "doc_id", "left_semi"), "compared-texts")
    size, count = texts.agg(F.sum(F.octet_length("text")), F.count(F.lit(1))).first()
    buckets = F.lit(max(1, -(-(size or 0) // MEETING_BYTES)))
    # Where hardly two pairs share a text, this many tasks keep each within the same bound.
    most = 2 * pairs.count() * (size or 0) // max(1, count) // MEETING_BYTES
    tasks = max(int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions")), most)
    sides = [F.pmod(F.xxhash64(c), buckets) for c in ("doc_a", "doc_b")]
    met = pairs.withColumn("task", F.pmod(F.xxhash64(*sides), F.lit(tasks)))
    sent = met.select(F.col("task").alias("at"), F.explode(F.array("doc_a", "doc_b")).alias("doc_id")).distinct().join(texts, "doc_id")

    def compare(met: pa.Table, sent: pa.Table) -> pa.Table:
        found = dict(zip(sent["doc_id"].to_pylist(), shingle_sets(sent["text"].combine_chunks()), strict=True))
        linked = []
        for a, b in zip(met["doc_a"].to_pylist(), met["doc_b"].to_pylist(), strict=True):
            x, y = found[a], found[b]
            shared = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(100 * shared >= 80 * (len(x) + len(y) - shared))
        return pa.table({"a": met["a"], "b": met["b"], "linked": pa.array(linked, pa.bool_())})

    return met.groupBy("task").cogroup(sent.groupBy("at")).applyInArrow(compare, "a long, b long, linked boolean")


def _open_pairs(groups: DataFrame, components: DataFrame, classes: DataFrame, width: int) -> DataFrame:
    """Pairs (a, b) in one group but not in one component whose sketches allow a link.

    For each member its ``width`` nearest ones, and one more with the ``cut`` group if
    there are others. Links found between the nearest join most components, so that
    few of the other pairs stay open, and those only in groups that were cut.
    """
    member = groups.select("group", F.explode("members").alias("class"))
    placed = member.join(components.toDF("class", "component"), "class", "left")
    placed = stage(placed.withColumn("component", F.coalesce("component", "class")), "grouped")
    sizes = placed.groupBy("group", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = sizes.groupBy("group").agg(
        F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("size"), F.count(F.lit(1)).alias("components")
    )
    mixed = mixed.where("components > 1").select(
        "group", "size", F.col("main.n").alias("main_n"), F.col("main.component").alias("main"),
        F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"),
        F.ceil((F.col("size") - F.col("main.n")) / BLOCK).cast("int").alias("guest_blocks"),
    )
    # All members stay in a block, and those outside the largest component visit every block.
    # Where a member visits its own block, one row stands for both.
    mixed = stage(mixed.withColumn("guest_n", F.col("size") - F.col("main_n")), "mixed")
    member = placed.join(mixed, "group").withColumn("hash", F.xxhash64("class"))
    own, guest = (F.pmod("hash", b).cast("int") for b in ("blocks", "guest_blocks"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sides = ["group", "class", "component", (F.col("component") == F.col("main")).alias("main")]
    at_home = member.select(*sides, own.alias("block"), every("guest_blocks").alias("guests"), guest.alias("as_guest"))
    at_home = at_home.select(
        *at_home.columns[:-1], F.lit(True).alias("hosts"), (~F.col("main") & (F.col("guests") == F.col("as_guest"))).alias("visits")
    )
    visiting = member.where("component <> main and blocks > 1").select(
        *sides, every("blocks").alias("block"), guest.alias("guests"), F.lit(False).alias("hosts"), F.lit(True).alias("visits"),
        own.alias("own"),
    ).where("block <> own").drop("own")
    dealt = at_home.unionByName(visiting).join(classes.select("class", "n", "sketch"), "class")

    rows = mixed.agg(F.sum(F.col("size") * F.col("guest_blocks") + F.col("guest_n") * F.col("blocks"))).first()[0] or 0
    tasks = max(int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // TASK_ROWS)
    meeting = F.xxhash64("group", "block", "guests")
    dealt = dealt.withColumn("meeting", meeting).withColumn("task", F.pmod("meeting", F.lit(tasks)))

    def near(table: pa.Table) -> pa.Table:
        table = table.sort_by([("meeting", "ascending"), ("hosts", "descending")])
        n, main, visits, meets = (table[c].to_numpy() for c in ("n", "main", "visits", "meeting"))
        name, component, group = (table[c].to_numpy() for c in ("class", "component", "group"))
        sketches = table["sketch"].combine_chunks()
        words, starts = sketches.flatten().to_numpy().view(np.uint64), sketches.offsets.to_numpy() - sketches.offsets[0].as_py()
        long = np.diff(starts)

        def distances(i: int, js: np.ndarray) -> np.ndarray:
            apart, own = np.empty(len(js), np.int64), words[starts[i] : starts[i + 1]]
            for size in np.unique(long[js]):
                some = long[js] == size
                others, mine = words[starts[js[some], None] + np.arange(size)], own
                if size > len(own):
                    others = others[:, : len(own)] ^ others[:, len(own) :]
                elif size < len(own):
                    mine = own[:size] ^ own[size:]
                apart[some] = np.bitwise_count(others ^ mine).sum(axis=1, dtype=np.int64)
            return apart

        # The hosts of a meeting come before those who only visit.
        first = np.searchsorted(meets, meets)
        hosts = np.concatenate([[0], np.cumsum(table["hosts"].to_numpy())])
        last = first + hosts[np.searchsorted(meets, meets, "right")] - hosts[first]
        out: list[tuple[int, int, int | None]] = []
        for i in np.flatnonzero(visits):
            js = np.arange(first[i], last[i])
            fits = (component[js] != component[i]) & (main[js] | (name[js] > name[i]))
            js = js[fits & (4 * n[js] <= 5 * n[i]) & (4 * n[i] <= 5 * n[js])]
            if not len(js):
                continue
            apart = distances(i, js)
            fits = apart <= (n[js] + n[i]) // 9
            js, apart = js[fits], apart[fits]
            nearest = js[np.argsort(apart, kind="stable")[: width + 1]]
            out += [(max(name[i], name[j]), min(name[i], name[j]), group[i] if k == width else None) for k, j in enumerate(nearest)]
        a, b, cut = zip(*out, strict=True) if out else ((), (), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "cut": pa.array(cut, pa.int64())})

    return dealt.groupBy("task").applyInArrow(near, "a long, b long, cut long").distinct()


def similar_documents(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of every document."""
    limit_python_batches(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = stage(_profiles(texts), "profiles")
    common = _common_cells(profiles)
    profiles = profiles.where("counts is null").drop("counts")
    first = profiles.where("n > 0").groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    classes = profiles.join(first, ["class", "doc_id"]).dropDuplicates(["class"])
    classes = stage(classes.select("class", "doc_id", "n", "sketch"), "classes")
    # A set sends up to one key of 16 bytes for every two of its shingles.
    sent = 8 * (classes.agg(F.sum("n")).first()[0] or 0)
    buckets = max(4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), sent // KEY_BYTES)
    groups = stage(_groups(texts, buckets, common), "groups")

    hub = F.array_min("members")
    stars = groups.select(F.explode("members").alias("a"), hub.alias("b")).where("a > b").distinct()
    side = classes.select("class", "n", "sketch")
    near = stars.join(side.toDF("a", "n_a", "sketch_a"), "a").join(side.toDF("b", "n_b", "sketch_b"), "b")
    fits = (4 * F.col("n_a") <= 5 * F.col("n_b")) & (4 * F.col("n_b") <= 5 * F.col("n_a"))
    near = near.where(fits).withColumn("apart", _apart("sketch_a", "sketch_b"))
    near = near.where(F.col("apart") <= F.floor((F.col("n_a") + F.col("n_b")) / 9))
    # Most members need no more than their nearest hub; the other pairs stay open.
    near = near.groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b"))
    tested = stage(_verified(stage(near.select("a", "b"), "stars"), classes, texts), "tested")
    components = connected_components(tested.where("linked"))

    width = 2
    while True:
        found = stage(_open_pairs(groups, components, classes, width), "open-pairs")
        pairs = stage(found.where("cut is null").join(tested, ["a", "b"], "left_anti").select("a", "b"), "untested")
        if not pairs.isEmpty():
            tested = stage(tested.unionByName(_verified(pairs, classes, texts)), "tested")
            components = connected_components(tested.where("linked"))
        cut = found.where("cut is not null").select(F.col("cut").alias("group")).distinct()
        if cut.isEmpty():
            break
        # All open pairs of the other groups have been tested.
        groups = stage(groups.join(cut, "group", "left_semi"), "cut-groups")
        width *= 8

    whole = classes.select("class", "doc_id").join(components.toDF("class", "component"), "class", "left")
    whole = stage(whole.withColumn("component", F.coalesce("component", "class")), "labelled")
    least = stage(whole.groupBy("component").agg(F.min("doc_id").alias("component_id")), "components")
    named = stage(whole.join(least, "component").select("class", "component_id"), "named")
    return profiles.join(named, "class", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_each(documents: DataFrame) -> DataFrame:
    """One row of each component, that with the smallest doc_id, with its columns as they were.

    Rows are told apart by a stored number, so repeated and null ids are judged
    by their texts like all others. Of rows without words, one for each id stays.
    """
    rows = stage(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    found = similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"))
    found = found.select(F.col("doc_id").alias("_row"), "component_id", (F.col("n_shingles") == 0).alias("blank"))
    named = found.join(rows.select("_row", "doc_id"), "_row")
    same = [
        F.when(~F.col("blank"), F.col("component_id")).alias("component"),
        F.when(F.col("blank"), F.col("doc_id")).alias("id"),
        F.when(F.col("blank") & F.col("doc_id").isNull(), F.col("_row")).alias("row"),
    ]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = named.groupBy(*same).agg(first).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*documents.columns)
