"""Cut passages that an earlier document already holds, found by prefix doubling.

Every text is taken as UTF-8 bytes.  A byte goes if it lies in a string of
``length`` bytes that also starts in a document with a smaller id.

Strings are named by prefix doubling: the name of a longer string is made of
the pair of names of its two halves, at growing offsets.  Sorting all positions
of a corpus by such pairs would shuffle many times its size, so a string takes
part in the first round only through the smallest half-length name within it,
its *anchor*: equal strings have equal anchors.  Anchors that only one document
has are unique, and their strings drop out.  The second round sorts the pairs
of the strings that are left, and the rank of a string is the smallest id of a
document that has it.  The length is then reached, and the search ends.

Both rounds rank within each task before the shuffle, which then gets every
string once from a task, however many documents hold it.  Equal texts are
settled beforehand.  Strings count as equal if their 64-bit names agree.

Texts are dealt into blocks, and so is all that a round finds out about them, so
that results come back in few rows and the texts are shuffled only once.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.sources.messages import table_path
from feedpulse.sources.sinks import stored

#: Text bytes whose strings meet in one group, which bounds the memory of a task: all anchors, or all strings.
ANCHOR_GROUP_BYTES, STRING_GROUP_BYTES = 32 << 20, 6 << 20
#: Text bytes in a block of texts.
BLOCK_BYTES = 8 << 20
#: Text bytes that are hashed at once.
CHUNK_BYTES = 1 << 19
#: Strings that a task ranks before it sends them on.
TASK_STRINGS = 1 << 20

_BYTE_NAMES = np.random.default_rng(50).integers(1, 2**63, 256, dtype=np.uint64)


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of strings made of two parts, from the names of the parts."""
    name = left * np.uint64(0x9E3779B97F4A7C15)
    name += right
    name ^= name >> np.uint64(31)
    name *= np.uint64(0xD6E8FEB86659FD93)
    name ^= name >> np.uint64(32)
    return name


def _names(part: np.ndarray, length: int) -> np.ndarray:
    """The name of the string of ``length`` bytes that starts at each position."""
    name, size = _BYTE_NAMES[part], 1
    while size < length:
        offset = min(size, length - size)
        name = _pair(name[:len(name) - offset], name[offset:])
        size += offset
    return name


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    size = 1
    while size < width:
        offset = min(size, width - size)
        values = np.minimum(values[:len(values) - offset], values[offset:])
        size += offset
    return values


def _strings(texts: pa.Array, length: int):
    """Chunk by chunk: document number, position, anchor and the half names of every string of ``length`` bytes.

    Positions count from the start of the document.  The last item gives the
    name of a string for its index in the chunk.
    """
    half = length - length // 2
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    flat = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for start in range(int(ends[0]), int(ends[-1]) - length + 1, CHUNK_BYTES):
        stop = min(start + CHUNK_BYTES + length - 1, int(ends[-1]))
        document = np.repeat(np.arange(len(texts)), np.diff(np.clip(ends, start, stop)))
        halves = _names(flat[start:stop], half)
        anchor = _smallest(halves, length - half + 1)
        at = np.flatnonzero(document[:len(anchor)] == document[length - 1:])
        if len(at):
            yield (document[at], at + start - ends[document[at]], anchor[at],
                   lambda i, at=at, halves=halves: _pair(halves[at[i]], halves[at[i] + length - half]))


def _packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``values`` that begins at ``starts``."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _unpacked(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """All values of a binary column in a row."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a sorted table goes on to another key."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


_FIELDS = (("doc", np.int64), ("tag", np.int32), ("anchor", np.uint64), ("name", np.uint32), ("at", np.int32))
_SENT = "bucket int, settled boolean, " + ", ".join(f"{name} binary" for name, _ in _FIELDS)
_SENT_SCHEMA = pa.schema([("bucket", pa.int32()), ("settled", pa.bool_()), *((name, pa.binary()) for name, _ in _FIELDS)])
_MARKS = "block int, copy_doc long, copy_tag int, docs binary, tags binary, sizes binary, found binary"
"""What a block learns about its texts: one that is a copy, or values found for many, ``sizes`` of them for each."""


def _ranked(doc: np.ndarray, anchor: np.ndarray, name: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each string: the smallest and largest document that has it, and whether the row stands for it."""
    key = _pair(anchor, name)
    order = np.argsort(key)
    starts = _changes(key[order])
    docs, sizes = doc[order], np.diff(np.append(starts, len(doc)))
    low, high, first = np.empty_like(doc), np.empty_like(doc), np.zeros(len(doc), bool)
    low[order] = np.repeat(np.minimum.reduceat(docs, starts), sizes)
    high[order] = np.repeat(np.maximum.reduceat(docs, starts), sizes)
    first[order[starts]] = True
    return low, high, first


def _sent(table: dict[str, np.ndarray], buckets: int, earliest: bool) -> pa.RecordBatch:
    """Rank the strings of a task; pack what is settled and what other tasks must know by bucket."""
    low, high, first = _ranked(table["doc"], table["anchor"], table["name"])
    asked, settled = (table["doc"] == low, table["doc"] > low) if earliest else (first, low < high)
    picked = np.concatenate([np.flatnonzero(asked), np.flatnonzero(settled)])
    done = np.arange(len(picked)) >= np.count_nonzero(asked)
    bucket = np.where(done, table["doc"][picked] % buckets, (table["anchor"][picked] % np.uint64(buckets)).astype(np.int64))
    order = np.argsort((2 * bucket + done).astype(np.uint16 if buckets < 1 << 15 else np.int64), kind="stable")
    picked, bucket, done = picked[order], bucket[order], done[order]
    starts = _changes(bucket, done)
    columns = {name: table[name][picked] for name, _ in _FIELDS}
    columns["anchor"][done if earliest else slice(None)] = 0  # to leave out unique anchors, the 32 bits in ``name`` do
    steps = np.diff(columns["at"], prepend=np.int32(0))  # small numbers shrink in the shuffle
    steps[starts] = columns["at"][starts]
    columns["at"] = steps
    return pa.RecordBatch.from_arrays([pa.array(bucket[starts].astype(np.int32)), pa.array(done[starts]),
                                       *(_packed(values, starts) for values in columns.values())], schema=_SENT_SCHEMA)


def _found(earliest: bool, blocks: int):
    """Rank the strings of a bucket: the anchors that several documents have, or the strings that an earlier one has."""

    def found(group: pa.Table) -> pa.Table:
        sizes = [len(x) // 4 for x in group["name"].to_pylist()]
        table = {name: _unpacked(group[name], kind) for name, kind in _FIELDS}
        at = np.concatenate([np.cumsum(np.frombuffer(x, np.int32)) for x in group["at"].to_pylist()]).astype(np.int32)
        settled = np.repeat(group["settled"].to_numpy(), sizes)
        keep = settled.copy()
        asked = np.flatnonzero(~settled)
        if len(asked):
            low, high, _ = _ranked(table["doc"][asked], table["anchor"][asked], table["name"][asked])
            keep[asked] = table["doc"][asked] > low if earliest else low < high
        doc, tag = table["doc"][keep], table["tag"][keep]
        value = at[keep] if earliest else table["name"][keep]
        order = np.argsort((doc ^ tag) % blocks, kind="stable")
        doc, tag, value = doc[order], tag[order], value[order]
        starts = _changes(doc, tag) if len(doc) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(starts, len(doc))).astype(np.int32)
        doc, tag = doc[starts], tag[starts]
        block = ((doc ^ tag) % blocks).astype(np.int32)
        first = _changes(block) if len(block) else starts
        return pa.table({
            "block": block[first], "copy_doc": pa.nulls(len(first), pa.int64()), "copy_tag": pa.nulls(len(first), pa.int32()),
            "docs": _packed(doc, first), "tags": _packed(tag, first), "sizes": _packed(sizes, first),
            "found": pa.array([value[i:j].tobytes() for i, j in zip(starts[first], [*starts[first[1:]], len(value)], strict=True)], pa.binary())})

    return found


def _learned(texts: pa.Table, marks: pa.Table) -> tuple[np.ndarray, list[list[np.ndarray]]]:
    """For each text of a block: whether it is a copy, and the values found for it."""
    copies = set(zip(marks["copy_doc"].to_pylist(), marks["copy_tag"].to_pylist(), strict=True)) - {(None, None)}
    values = {}
    for docs, tags, sizes, found in zip(*(marks[c].to_pylist() for c in ("docs", "tags", "sizes", "found")), strict=True):
        if docs:
            ends = np.cumsum(np.frombuffer(sizes, np.int32)).tolist()
            found = np.frombuffer(found, np.uint32)
            for doc, tag, start, end in zip(np.frombuffer(docs, np.int64).tolist(), np.frombuffer(tags, np.int32).tolist(),
                                            [0, *ends], ends, strict=False):
                values.setdefault((doc, tag), []).append(found[start:end])
    keys = list(zip(texts["doc"].to_pylist(), texts["tag"].to_pylist(), strict=True))
    return np.array([key in copies for key in keys], bool), [values.get(key, []) for key in keys]


def _search(texts: DataFrame, marks: DataFrame, length: int, buckets: int, blocks: int, earliest: bool) -> DataFrame:
    """One round over the blocks of ``texts``, as further marks.

    The first round finds the anchors that several documents have.  With
    ``earliest``, the second has these in ``marks`` and finds the positions of
    strings that an earlier document has.
    """

    def run(block: pa.Table, learned: pa.Table) -> pa.Table:
        copy, values = _learned(block, learned)
        wanted = ~copy & block["doc"].is_valid().to_numpy()
        block = block.filter(pa.array(wanted))
        doc, tag = block["doc"].to_numpy(), block["tag"].to_numpy()
        values = [values[i] for i in np.flatnonzero(wanted)]
        counts = [sum(map(len, v)) for v in values]
        shared = np.unique(np.repeat(np.arange(len(values), dtype=np.uint64), counts) << np.uint64(32)
                           | np.concatenate([np.zeros(0, np.uint32), *(x for v in values for x in v)]))
        sent, waiting, count = [], [], 0
        text = pa.concat_arrays(block["text"].chunks) if len(block) else pa.array([], pa.binary())
        for number, at, anchor, name in _strings(text, length):
            runs = _changes(number, anchor)
            if earliest:
                known = np.isin(number[runs].astype(np.uint64) << np.uint64(32) | anchor[runs] >> np.uint64(32), shared)
                picked = np.flatnonzero(np.repeat(known, np.diff(np.append(runs, len(number)))))
                names = (name(picked) >> np.uint64(32)).astype(np.uint32)
            else:
                picked, names = runs, (anchor[runs] >> np.uint64(32)).astype(np.uint32)
            place = at[picked].astype(np.int32) if earliest else np.zeros(len(picked), np.int32)
            waiting.append((doc[number[picked]], tag[number[picked]], anchor[picked], names, place))
            count += len(picked)
            if count >= TASK_STRINGS:
                sent.append(_sent(_table(waiting), buckets, earliest))
                waiting, count = [], 0
        if count:
            sent.append(_sent(_table(waiting), buckets, earliest))
        return pa.Table.from_batches(sent, _SENT_SCHEMA)

    sent = texts.groupBy("block").cogroup(marks.groupBy("block")).applyInArrow(run, _SENT)
    return sent.groupBy("bucket").applyInArrow(_found(earliest, blocks), _MARKS)


def _table(parts: list[tuple]) -> dict[str, np.ndarray]:
    return {name: np.concatenate(column) for (name, _), column in zip(_FIELDS, zip(*parts, strict=True), strict=True)}


def _without(length: int):
    """Cut the strings that start at the found positions."""

    def run(block: pa.Table, learned: pa.Table) -> pa.Table:
        kept, removed, spans = [], [], []
        for text, copy, found in zip(block["text"].to_pylist(), *_learned(block, learned), strict=True):
            if copy:
                left, gone, runs = b"", len(text), 1
            elif found:
                at = np.sort(np.concatenate(found).astype(np.int64))
                first = np.flatnonzero(np.append(True, at[1:] > at[:-1] + length))
                begin, end = at[first], np.append(at[first[1:] - 1], at[-1]) + length
                left = b"".join(text[a:b] for a, b in zip([0, *end], [*begin, len(text)], strict=True))
                gone, runs = len(text) - len(left), len(first)
            else:
                left, gone, runs = text, 0, 0
            kept.append(left)
            removed.append(gone)
            spans.append(runs)
        return pa.table({"doc_id": block["doc"], "kept": pa.array(kept, pa.binary()),
                         "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64())})

    return run


def cut_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id``, ``kept`` (bytes), ``n_removed`` and ``n_spans`` for every row of ``docs`` (doc_id, text).

    ``n_spans`` counts the maximal runs of removed bytes.  A null text is
    empty.  Rows without a doc_id are kept whole and cut nothing, rows with
    equal doc_ids cut nothing from each other, and other columns are ignored.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    plain = docs.selectExpr("CAST(doc_id AS LONG) AS doc", "CAST(coalesce(CAST(text AS STRING), '') AS BINARY) AS text")
    size = plain.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    texts = plain.withColumn("tag", F.expr("hash(text)")).withColumn(
        "block", F.expr(f"CAST(pmod(coalesce(doc, 0) ^ tag, {blocks}) AS INT)"))

    digests = texts.where(F.octet_length("text") >= length).selectExpr("block", "doc", "tag", "md5(text) AS digest")
    firsts = digests.groupBy("digest").agg(F.min("doc").alias("first"))
    copies = stored(digests.join(firsts, "digest").where("doc > first").selectExpr(
        "block", "doc AS copy_doc", "tag AS copy_tag", *[f"CAST(NULL AS BINARY) AS {c}" for c in ("docs", "tags", "sizes", "found")]),
        "copied-texts")
    anchors = _search(texts, copies, length, 1 + size // ANCHOR_GROUP_BYTES, blocks, earliest=False)
    found = _search(texts, copies.unionByName(anchors), length, 1 + size // STRING_GROUP_BYTES, blocks, earliest=True)
    return texts.groupBy("block").cogroup(copies.unionByName(found).groupBy("block")).applyInArrow(
        _without(length), "doc_id long, kept binary, n_removed long, n_spans long")


def unrepeated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that earlier documents hold, as sizes and a digest."""
    cut = cut_repeated_passages(spark.read.parquet(table_path(sf_dir, "documents")))
    return cut.selectExpr("doc_id", "octet_length(kept) + n_removed AS n_bytes", "n_removed", "n_spans",
                          "sha2(kept, 256) AS kept_sha256")
