"""Near-duplicate documents by SimHash, found in a grid of segment bit counts.

The 64 bits of a fingerprint fall into 32 segments of two.  Their bit counts
(0 to 2) are a point whose Manhattan distance to another is never more than
the number of differing bits.  Points within distance 4 agree in full on at
least three of seven groups of segments, so each fingerprint enters 35 grid
cells, one for each choice of three groups, and any two linked fingerprints
share a cell.  Large tables use more groups, as their cells would fill up.
Inside a cell the Manhattan distance is a first test, and the bits of the pairs
that pass it are compared.

Equal fingerprints are one point, however many documents have them.  A cell
gives links that connect its members, not all pairs of them.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.llm.components import connected_components
from steerage.llm.tables import read_table, shuffle_partitions, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
EVEN_BITS = 0x5555555555555555
SMALL_CELL = 16
FULL_CELL = 4096  # fingerprints in the fullest cell, if their bits were random
SHINGLES_AT_ONCE = 1 << 16
UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
TO_LOWER = bytes.maketrans(UPPER, LOWER)


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode().translate(TO_LOWER).split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    line, starts = b" ".join(words), [0, *(ends[:-1] + 1).tolist()]
    count = max(1, len(words) - shingle + 1)
    spans = zip(starts[:count], ends[min(shingle, len(words)) - 1:].tolist())
    hashes, total = (xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans), np.zeros(64, np.int64)
    for at in range(0, count, SHINGLES_AT_ONCE):
        some = np.fromiter(itertools.islice(hashes, SHINGLES_AT_ONCE), np.uint64, min(SHINGLES_AT_ONCE, count - at))
        total += np.unpackbits(some.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > count).tobytes(), "big")


def agreeing_groups(points: int, max_bits: int) -> int:
    """How many groups of segments make a cell for a table of so many fingerprints.

    The likeliest value of a segment, one bit of two, has a chance of a half.
    More groups cut finer cells and put each fingerprint into more of them.
    """
    enough = (r for r in range(3, 32 - max_bits) if points <= FULL_CELL * 2 ** (32 * r / (max_bits + r)))
    return next(enough, 32 - max_bits)


def segment_counts(bits: np.ndarray) -> np.ndarray:
    """The bits of each segment in order, ones last: they differ in as many bits as the counts' Manhattan distance."""
    even, shifted = np.uint64(EVEN_BITS), bits >> np.uint64(1)
    return (bits | shifted) & even | (bits & shifted & even) << np.uint64(1)


def _grid(max_bits: int, agree: int = 3) -> list[int]:
    """Masks of the segment groups that must agree: every ``agree`` of ``max_bits + agree`` groups."""
    groups = [sum(3 << 2 * int(s) for s in part) for part in np.array_split(np.arange(32), max_bits + agree)]
    return [sum(choice) for choice in itertools.combinations(groups, agree)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _near(bits: np.ndarray, counts: np.ndarray, left, right: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs of rows differ in at most ``max_bits`` bits; ``left`` is one row or as many as ``right``."""
    near = np.bitwise_count(counts[right] ^ counts[left]) <= max_bits
    some = np.flatnonzero(near)
    near[some] = np.bitwise_count(bits[right[some]] ^ bits[left if np.ndim(left) == 0 else left[some]]) <= max_bits
    return near


def _spanning(bits: np.ndarray, counts: np.ndarray, max_bits: int):
    """Links (i, j) that connect the members of a cell as all their links would."""
    rest = np.arange(len(bits))
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            at = front.pop()
            near = _near(bits, counts, at, rest, max_bits)
            if near.any():
                yield np.full(near.sum(), at), rest[near]
                front.extend(rest[near])
                rest = rest[~near]


def cell_links(cell: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows that share a cell; ``cell`` is sorted."""
    starts = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1))
    sizes = np.diff(starts, append=len(cell))
    left, right, counts = [], [], segment_counts(bits)
    after = np.repeat(starts + sizes, sizes) - np.arange(len(cell))  # rows of the cell from here on
    small = np.repeat(sizes <= SMALL_CELL, sizes)
    for step in range(1, SMALL_CELL):
        rows = np.flatnonzero(small & (after > step))
        if not len(rows):
            break
        rows = rows[_near(bits, counts, rows, rows + step, max_bits)]
        left.append(rows)
        right.append(rows + step)
    for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
        for a, b in _spanning(bits[start:start + size], counts[start:start + size], max_bits):
            left.append(a + start)
            right.append(b + start)
    return np.concatenate(left or [np.empty(0, int)]), np.concatenate(right or [np.empty(0, int)])


def near_fingerprints(points: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (u, v) between ids of ``points`` (id, bits) whose bits differ in at most ``max_bits``.

    They connect what all such links connect.
    """
    masks = _grid(max_bits, agreeing_groups(points.count(), max_bits))
    # The bit counts of all segments in one number, as in segment_counts.
    even, shifted = F.lit(EVEN_BITS), F.shiftrightunsigned("bits", 1)
    counts = (F.col("bits").bitwiseOR(shifted).bitwiseAND(even)
              .bitwiseOR(F.shiftleft(F.col("bits").bitwiseAND(shifted).bitwiseAND(even), 1)))
    cells = points.select("id", "bits", F.explode(F.array(*[
        F.xxhash64(F.lit(n), counts.bitwiseAND(F.lit(_signed(mask)))) for n, mask in enumerate(masks)])).alias("cell"))
    spread = cells.repartition(shuffle_partitions(points.sparkSession), "cell").sortWithinPartitions("cell")

    def link(batches):
        held = None
        for pdf in itertools.chain(batches, [None]):
            if pdf is not None:
                held = pdf if held is None else pd.concat([held, pdf])
            if held is None or not len(held):
                continue
            cell = held["cell"].to_numpy()
            whole = len(cell) if pdf is None else int(np.searchsorted(cell, cell[-1]))  # the last cell may go on
            if whole:
                a, b = cell_links(cell[:whole], held["bits"].to_numpy()[:whole].view(np.uint64), max_bits)
                ids = held["id"].to_numpy()
                yield pd.DataFrame({"u": ids[a], "v": ids[b]}).drop_duplicates()
                held = held.iloc[whole:]

    return spread.mapInPandas(link, "u long, v long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Documents are linked where their fingerprints differ in at most
    ``max_bits`` bits; component_id is the smallest doc_id reachable over
    links.  Texts without words, null ones too, have fingerprint zero and are
    linked like any other.  Rows that repeat are linked with each other, and
    a null doc_id takes the component of the ids with its fingerprint (null
    if there is none).  Other columns are ignored.
    """
    def fingerprints(batches):
        for pdf in batches:
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "bits": np.fromiter(
                (fingerprint(t, shingle) for t in pdf["text"]), np.uint64, len(pdf)).view(np.int64)})

    marked = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                    .mapInArrow(_in_pandas(fingerprints), "doc_id long, bits long"), "fingerprints")
    points = stored(marked.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("id")), "points")
    components = connected_components(near_fingerprints(points, max_bits))
    named = stored(points.join(components, points.id == components.node, "left")
                   .select("bits", F.coalesce("component", "id").alias("component_id")), "components")
    return marked.join(named, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def _in_pandas(function):
    """Run a function of pandas batches on Arrow batches; ids with nulls stay whole numbers."""
    import pyarrow as pa

    def run(batches):
        frames = (batch.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get) for batch in batches)
        for out in function(frames):
            yield pa.RecordBatch.from_pandas(out, preserve_index=False)
    return run


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose wording is nearly the same."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
