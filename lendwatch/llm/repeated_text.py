"""Remove long strings that stand anywhere else in a corpus.

Every string of ``WINDOW`` bytes is represented by an anchor: the shorter string
inside it with the smallest hash. Equal strings have equal anchors at equal
places, so only strings whose anchor occurs elsewhere need a closer look.
Neighbouring strings with one anchor form a run, and runs that are equal as a
whole are settled by one hash. The others, at the edges of a repeated passage,
are compared in short blocks of strings, and string by string only where two
blocks agree in part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.blocks import map_texts, mix, utf8_view
from lendwatch.llm.components import stored
from lendwatch.llm.filters import may_be_in
from lendwatch.llm.shingles import BASE, INVERSE, powers

WINDOW = 400
ANCHOR = 200
PLACE_BITS = 31
BLOCK = 16
RUN = pa.struct({"anchor": pa.int64(), "whole": pa.int64(), "extent": pa.int64()})
BLOCK_ROW = pa.struct({"core": pa.int64(), "whole": pa.int64(), "first": pa.int32(), "last": pa.int32()})


class StringHashes:
    """Hashes of any substring of some bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(mix(np.arange(1, 257, dtype=np.uint64) * BASE)[data] * powers(BASE, len(data)), out=self.sums[1:])
        self.back = powers(INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self.sums[stops] - self.sums[starts]) * self.back[starts] + (stops - starts).astype(np.uint64))


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def runs_of_text(data: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: its hash, a hash of the whole run, and the run's extent.

    ``extent`` packs the first window and, in 8 bits each, how far behind it the last window and the anchor start.
    """
    if len(data) < WINDOW:
        return {k: np.zeros(0, np.int64) for k in ("anchor", "whole", "extent")}
    hashes = StringHashes(data)
    starts = np.arange(len(data) - ANCHOR + 1)
    grams = hashes.of(starts, starts + ANCHOR)
    places = np.uint64((1 << PLACE_BITS) - 1)
    chosen = (smallest_in_window((grams & ~places) | starts.astype(np.uint64), WINDOW - ANCHOR + 1) & places).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(np.diff(chosen)) + 1))
    last = np.concatenate((first[1:] - 1, [len(chosen) - 1]))
    anchor = chosen[first]
    whole = mix(hashes.of(first, last + WINDOW) + (anchor - first).astype(np.uint64))
    return {"anchor": grams[anchor].view(np.int64), "whole": whole.view(np.int64), "extent": (first << 16) | ((last - first) << 8) | (anchor - first)}


def blocks_of_run(hashes: StringHashes, run: dict[str, int]) -> dict[str, np.ndarray]:
    """A run's windows in blocks counted from its anchor, so that equal windows lie in equal blocks.

    ``core`` is a hash of the bytes that all windows of a full block share, ``whole``
    one of all bytes that the block's windows in this run cover.
    """
    low, high = (run["first"] - run["place"]) // BLOCK, (run["last"] - run["place"]) // BLOCK
    start = run["place"] + BLOCK * np.arange(low, high + 1)
    first, last = np.maximum(start, run["first"]), np.minimum(start + BLOCK - 1, run["last"])
    whole = mix(hashes.of(first, last + WINDOW) + (first - start).astype(np.uint64))
    return {"core": hashes.of(start + BLOCK - 1, start + WINDOW).view(np.int64), "whole": whole.view(np.int64), "first": first, "last": last}


def lists_of_rows(found: list[dict[str, np.ndarray]], kind: pa.DataType) -> pa.Array:
    """One list of structs per text, from one dictionary of columns per text."""
    ends = np.cumsum([0, *[len(f["whole"]) for f in found]])
    columns = [pa.array(np.concatenate([f[field.name] for f in found])).cast(field.type) for field in kind]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, fields=[*kind]))


def list_runs(block: pa.RecordBatch) -> dict:
    data, ends = utf8_view(block.column("text"))
    return {"runs": lists_of_rows([runs_of_text(data[s:e]) for s, e in zip(ends[:-1], ends[1:], strict=True)], RUN)}


def list_blocks(block: pa.RecordBatch) -> dict:
    """Blocks of windows in the runs that a text is asked about, with a hash of every window."""
    data, ends = utf8_view(block.column("text"))
    out, windows = [], []
    for start, end, row in zip(ends[:-1], ends[1:], block.column("row").to_pylist(), strict=True):
        hashes = StringHashes(data[start:end])
        runs = [blocks_of_run(hashes, run) for run in row["asked"]]
        found = {k: np.concatenate([r[k] for r in runs]) for k in runs[0]}
        sizes = found["last"] - found["first"] + 1
        places = np.repeat(found["last"] + 1 - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        windows.append(hashes.of(places, places + WINDOW).view(np.int64))
        out.append(found)
    made = lists_of_rows(out, BLOCK_ROW)
    rows = made.flatten()
    cuts = np.cumsum(np.concatenate(([0], rows.field("last").to_numpy() - rows.field("first").to_numpy() + 1)))
    hashed = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(np.concatenate(windows)))
    fields = [*BLOCK_ROW, pa.field("windows", hashed.type)]
    return {"blocks": pa.ListArray.from_arrays(made.offsets, pa.StructArray.from_arrays([*rows.flatten(), hashed], fields=fields))}


def cut_spans(block: pa.RecordBatch) -> dict:
    """What stays of every text after its repeated windows are cut out."""
    data, ends = utf8_view(block.column("text"))
    kept, removed, spans = [], [], []
    for start, end, row in zip(ends[:-1], ends[1:], block.column("row").to_pylist(), strict=True):
        text = data[start:end]
        steps = np.zeros(len(text) + 1, np.int64)
        for span in row["spans"] or []:
            steps[span["first"]] += 1
            steps[span["last"] + WINDOW] -= 1
        gone = np.cumsum(steps)[:-1] > 0
        kept.append(text[~gone].tobytes())
        removed.append(int(gone.sum()))
        spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
    return {"kept": kept, "n_removed": removed, "n_spans": spans, "n_bytes": np.diff(ends)}


def remove_repeated_text(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """Cut every byte covered by a 400-byte string that also starts elsewhere in the corpus.

    Strings are judged on the input, so all their occurrences go; they never
    reach over the end of a text. Returns struct ``row`` with the ``keep``
    columns, ``kept`` (the remaining bytes, which may split a character),
    ``n_removed``, ``n_spans`` (removed stretches) and ``n_bytes``. Null texts
    count as empty; texts under 400 bytes stay whole. One row per input row.

    A text is known by a digest, so copies of whole texts are settled by a
    count, however many there are. Only texts that a filter cannot rule out
    travel to the spans found in them.
    """

    def among(found: DataFrame) -> Column:
        return may_be_in(found.select(F.xxhash64("digest").alias("id")), F.xxhash64("_digest"))

    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    known = docs.withColumn("_digest", F.unhex(F.substring(F.sha2(text, 256), 1, 32)))
    long = known.where(F.octet_length(text_col) >= WINDOW)
    runs = map_texts(long, ["_digest"], text_col, "runs array<struct<anchor: long, whole: long, extent: long>>", list_runs)
    runs = runs.select(F.col("row._digest").alias("digest"), F.explode("runs").alias("r")).select("digest", "r.*")
    spot = F.xxhash64("digest", "extent")
    spots = [F.min(spot).alias("a"), F.max(spot).alias("b")]
    # a stored side lets adaptive execution split the partitions of very common anchors
    anchors = stored(runs.groupBy("anchor").agg(*spots).where("a != b").select("anchor"))
    first = F.shiftright("extent", 16)
    places = {"first": first, "last": first + F.shiftright("extent", 8).bitwiseAND(255), "place": first + F.col("extent").bitwiseAND(255)}
    shared = stored(runs.join(anchors, "anchor").select("digest", "anchor", "whole", "extent", *[c.cast("int").alias(k) for k, c in places.items()]))

    groups = stored(shared.groupBy("anchor", "whole").agg(*spots, F.min(F.struct("digest", "place", "first", "last")).alias("one")))
    whole = shared.join(groups.where("a != b").select("anchor", "whole"), ["anchor", "whole"]).select("digest", "first", "last")
    mixed = groups.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor")
    asked = groups.join(mixed, "anchor").select("one.*").groupBy("digest").agg(F.collect_list(F.struct("place", "first", "last")).alias("asked"))
    asked = stored(asked)
    sources = known.where(among(asked)).select(F.col("_digest").alias("digest"), F.col(f"`{text_col}`").alias("text")).dropDuplicates(["digest"]).join(asked, "digest")
    blocks = map_texts(sources, ["digest", "asked"], "text", "blocks array<struct<core: long, whole: long, first: int, last: int, windows: array<long>>>", list_blocks)
    blocks = stored(blocks.select("row.digest", F.explode("blocks").alias("b")).select("digest", "b.*"))
    cores = blocks.groupBy("core").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("mixed")).where("n > 1").select("core", "mixed")
    met = stored(blocks.join(cores, "core").select("digest", "first", "last", F.when(F.col("mixed"), F.col("windows")).alias("windows")))
    windows = met.select("digest", "first", F.posexplode("windows").alias("at", "hash")).select("digest", F.expr("first + at").alias("at"), "hash")
    again = windows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    edges = windows.join(again, "hash").select("digest", F.col("at").alias("first"), F.col("at").alias("last"))
    edges = edges.unionByName(met.where("windows is null").select("digest", "first", "last"))
    copies = known.groupBy(F.col("_digest").alias("digest")).agg(F.count("*").alias("n"), F.first(F.octet_length(text)).alias("size"))
    copies = copies.where((F.col("n") > 1) & (F.col("size") >= WINDOW)).select("digest", F.lit(0).alias("first"), (F.col("size") - WINDOW).alias("last"))

    spans = stored(whole.unionByName(edges).unionByName(copies).groupBy("digest").agg(F.collect_set(F.struct("first", "last")).alias("spans")))
    rows = known.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept_row"), "_digest", text.alias("text"), among(spans).alias("_met"))
    met = rows.where("_met").join(spans, F.col("_digest") == F.col("digest"), "left").select("kept_row", "spans", "text")
    untouched = rows.where("not _met").select("kept_row", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"), "text")
    found = map_texts(met.unionByName(untouched), ["kept_row", "spans"], "text", "kept binary, n_removed long, n_spans long, n_bytes long", cut_spans)
    return found.select(F.col("row.kept_row").alias("row"), "kept", "n_removed", "n_spans", "n_bytes")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every document as repeated text, and a digest of what remains."""
    found = remove_repeated_text(spark.read.parquet(f"{data_dir}/documents.parquet"), ["doc_id"])
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
