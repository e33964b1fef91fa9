"""Exact removal of long passages that a corpus holds more than once.

Sorting every suffix of a corpus would compare far more than needed, so only
content-chosen positions (anchors) are ranked, at least one in every string of
the wanted length. Anchors start in buckets by the bytes that follow them.
Buckets with a single member are done. The others are refined by the identifier
of a longer stretch around the anchor: members that share it repeat as a whole.
What remains are places where a repeat begins or ends, and those few are refined
once more, by the identifier of each string of the full length.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import pinned, strings, text_key

CORE = 100
BLOCK = 1 << 20
#: Buckets with more members than this are refined by a shuffle of single strings instead of in one task.
CROWDED = 20_000
GROUP = 4_000


def _slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every run of ``size`` values."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[:len(values) - (size - width)], values[size - width:]) if size > width else values


def anchors(data: bytes, length: int) -> np.ndarray:
    """Positions chosen by content alone: every string of ``length`` bytes has one at its least hashed gram.

    Equal strings have their anchors at the same places. CORE bytes from an
    anchor on lie within the string it was chosen in.
    """
    window = length - CORE + 1
    found = []
    for start in range(0, max(len(data) - length, 0) + 1, BLOCK):
        part = np.frombuffer(data[start:start + BLOCK + length - 1], np.uint8)
        if len(part) < length:
            break
        grams, width = part.astype(np.uint32) + np.uint32(1), 1
        while width < CORE:
            step = min(width, CORE - width)
            grams = grams[:-step] * np.uint32(0x9E3779B1 + 2 * width) + grams[step:]
            grams ^= grams >> np.uint32(15)
            width += step
        least = _slide(grams, window, np.minimum)
        edge = np.zeros(window - 1, np.uint32)
        found.append(start + np.flatnonzero(_slide(np.concatenate([edge, least, edge]), window, np.maximum) == grams))
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)


def _stretch(at: int, size: int, length: int) -> tuple[int, int]:
    """All bytes of the strings that hold the anchor's core."""
    return max(0, at - (length - CORE)), min(size, at + length)


def _ranked(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[dict]]:
    """Anchors with the hashes of their core and of their whole stretch.

    Of equal stretches within the text only the first is listed, with its
    number; what they cover is repeated for sure and returned as intervals.
    """
    at = anchors(data, length)
    ends = [_stretch(i, len(data), length) for i in at.tolist()]
    span = np.array([xxhash.xxh3_64_intdigest(data[a:b], i - a) for i, (a, b) in zip(at.tolist(), ends)], np.uint64).view(np.int64)
    _, first, which, uses = np.unique(span, return_index=True, return_inverse=True, return_counts=True)
    own: list[dict] = []
    for i in np.flatnonzero(uses[which] > 1).tolist():
        if own and ends[i][0] <= own[-1]["to"]:
            own[-1]["to"] = ends[i][1]
        else:
            own.append({"from": ends[i][0], "to": ends[i][1]})
    core = np.array([xxhash.xxh3_64_intdigest(data[i:i + CORE]) for i in at[first].tolist()], np.uint64).view(np.int64)
    return at[first].astype(np.int32), core, span[first], uses.astype(np.int32), own


def string_hashes(context: bytes, length: int) -> np.ndarray:
    """A hash of each string of ``length`` bytes in a short context."""
    data = np.frombuffer(context, np.uint8).astype(np.uint64) + np.uint64(1)
    powers = np.cumprod(np.full(2 * length, 0x5851F42D4C957F2D, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * powers[:len(data)])])
    count = len(data) - length + 1
    return (sums[length:] - sums[:count]) * powers[::-1][:count]


def _runs(places: np.ndarray) -> list[tuple[int, int]]:
    """First and last of each run of consecutive numbers."""
    breaks = np.flatnonzero(np.diff(places) > 1)
    return list(zip(places[np.append(0, breaks + 1)].tolist(), places[np.append(breaks, len(places) - 1)].tolist()))


def _refine(length: int):
    """Intervals of text ``key`` whose strings another member of the bucket has at the same distance from the anchor."""

    def refine(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates(["core", "span"])
        hashes = [string_hashes(x, length) * np.uint64(2 * i + 1) for x, i in zip(frame["context"], frame["core"].astype("category").cat.codes)]
        rel = [np.arange(len(h)) - left for h, left in zip(hashes, frame["left"])]
        sizes = [len(h) for h in hashes]
        mixed = np.concatenate(hashes) ^ (np.concatenate(rel).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        _, which, uses = np.unique(mixed, return_inverse=True, return_counts=True)
        twice = np.split(uses[which] > 1, np.cumsum(sizes)[:-1])
        out = []
        for key, at, left, single, hit in zip(frame["key"], frame["at"], frame["left"], frame["single"], twice):
            if single and hit.any():
                out += [(key, at - left + a, at - left + b + length) for a, b in _runs(np.flatnonzero(hit))]
        return pd.DataFrame(out, columns=["key", "from", "to"])

    return refine


def _refine_crowded(contexts: DataFrame, length: int) -> DataFrame:
    """The same for buckets of any size: one row for each string, counted before it is shuffled."""

    @F.pandas_udf("array<long>")
    def strings(parts: pd.Series) -> pd.Series:
        return parts.map(lambda x: string_hashes(x, length).view(np.int64).tolist())

    rows = (contexts.dropDuplicates(["core", "span"]).select("key", "at", "left", "single", "core", F.posexplode(strings("context")).alias("i", "string"))
            .withColumn("rel", F.col("i") - F.col("left")).withColumn("string", F.xxhash64("string", "rel")))
    twice = rows.groupBy("core", "string").count().where("count > 1").drop("count")
    return (rows.where("single").join(twice, ["core", "string"])
            .select("key", (F.col("at") + F.col("rel")).alias("from"), (F.col("at") + F.col("rel") + length).alias("to")))


def repeated_intervals(docs: DataFrame, length: int = 400) -> DataFrame:
    """Distinct texts that lose bytes: key, text and ``cuts`` (from, to), which may overlap."""

    @F.pandas_udf("at array<int>, core array<long>, span array<long>, uses array<int>, own array<struct<from: int, to: int>>")
    def ranked(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_ranked((x or "").encode(), length) for x in texts], columns=["at", "core", "span", "uses", "own"])

    @F.pandas_udf("array<struct<at: int, core: long, span: long, single: boolean, crowded: boolean, left: int, context: binary>>")
    def around(texts: pd.Series, marks: pd.Series) -> pd.Series:
        out = []
        for text, places in zip(texts, marks):
            data, found = text.encode(), []
            for m in places:
                if m["sample"]:
                    a, b = _stretch(m["at"], len(data), length)
                    found.append({x: m[x] for x in ("at", "core", "span", "single", "crowded")} | {"left": m["at"] - a, "context": data[a:b]})
            out.append(found)
        return pd.Series(out)

    docs = docs.where(F.octet_length("text") >= length)
    texts = pinned(docs.select("doc_id", text_key(F.col("text")).alias("key"), ranked("text").alias("r"))
                   .groupBy("key").agg(F.min("doc_id").alias("first_id"), F.first("r").alias("r")))
    places = texts.select("key", F.explode(F.arrays_zip("r.at", "r.core", "r.span", "r.uses")).alias("p")).select("key", "p.*")
    buckets = places.groupBy("core").agg(F.sum("uses").alias("members")).where("members > 1")
    shared = pinned(places.join(buckets.select("core"), "core"))
    spans = shared.groupBy("core", "span").agg(F.sum("uses").alias("uses"), F.min(F.struct("key", "at")).alias("least"))
    mixed = (spans.groupBy("core").agg(F.count(F.lit(1)).alias("spans"), F.min("uses").alias("fewest"))
             .select("core", ((F.col("spans") > 1) & (F.col("fewest") == 1)).alias("open"), (F.col("spans") > CROWDED).alias("crowded")))
    marks = (shared.drop("uses").join(spans.join(mixed, "core"), ["core", "span"])
             .select("key", F.struct("at", "core", "span", (F.col("uses") == 1).alias("single"), "crowded",
                                     (F.col("open") & (F.struct("key", "at") == F.col("least"))).alias("sample")).alias("m"))
             .groupBy("key").agg(F.collect_list("m").alias("marks"))
             .join(texts.select("key", "first_id", F.col("r.own").alias("own")), "key"))
    held = pinned(docs.select("doc_id", "text", text_key(F.col("text")).alias("key")).join(marks, "key")
                  .where(F.col("doc_id").eqNullSafe(F.col("first_id"))).select("key", "text", "marks", "own"))

    contexts = held.select("key", F.explode(around("text", "marks")).alias("c")).select("key", "c.*")
    fine = (contexts.where("not crowded").withColumn("group", F.pmod(F.xxhash64("core"), F.lit(max(1, shared.count() // GROUP))))
            .groupBy("group").applyInPandas(_refine(length), "key binary, `from` int, `to` int"))
    cuts = fine.unionByName(_refine_crowded(contexts.where("crowded"), length))
    partial = cuts.groupBy("key").agg(F.collect_set(F.struct("from", "to")).alias("cuts"))
    whole = F.transform(F.filter("marks", lambda m: ~m["single"]), lambda m: F.struct(
        F.greatest(m["at"] - (length - CORE), F.lit(0)).alias("from"), (m["at"] + length).alias("to")))
    return (held.join(partial, "key", "left")
            .select("key", "text", F.concat("own", whole, F.coalesce("cuts", F.array().cast("array<struct<from:int,to:int>>"))).alias("cuts")))


def cut_text(text: str, cuts: str) -> Column:
    """What is left of each text without the bytes in its cuts."""

    @F.pandas_udf("n_removed long, n_spans long, kept_sha256 string")
    def left(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        out = [_cut(x.encode(), y) for x, y in zip(texts, places)]
        return pd.DataFrame({"n_removed": [x for x, _, _ in out], "n_spans": [x for _, x, _ in out], "kept_sha256": strings(x for _, _, x in out)})

    return left(text, cuts)


def _cut(text: bytes, cuts: list[dict]) -> tuple[int, int, str]:
    edges = np.zeros(len(text) + 1, np.int64)
    for x in cuts:
        edges[x["from"]] += 1
        edges[min(x["to"], len(text))] -= 1
    gone = np.cumsum(edges)[:-1] > 0
    starts = np.diff(np.append(0, gone.astype(np.int8))) == 1
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
    return int(gone.sum()), int(starts.sum()), hashlib.sha256(kept).hexdigest()


def repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 for each row of ``docs`` (doc_id, text).

    Bytes are UTF-8. A byte goes if a string of ``length`` bytes over it also
    starts anywhere else in the input, the same text included; no string
    crosses texts. Null texts are empty; texts under ``length`` bytes stay, and
    every copy of a longer repeated text goes whole.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    removed = (repeated_intervals(docs, length).select("key", cut_text("text", "cuts").alias("c"))
               .select("key", "c.n_removed", "c.n_spans", "c.kept_sha256").dropDuplicates(["key"]))
    rows = docs.select("doc_id", text_key(F.col("text")).alias("key"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("sha"))
    copies = rows.groupBy("key").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    known = removed.join(copies, "key", "full")
    gone = (F.col("copies") > 1) & (F.col("n_bytes") >= length)

    def pick(all_gone: Column, some: str, none: Column) -> Column:
        return F.when(gone, all_gone).otherwise(F.coalesce(F.col(some), none)).alias(some)

    return rows.join(known, "key", "left").select(
        "doc_id", "n_bytes", pick(F.col("n_bytes"), "n_removed", F.lit(0).cast("long")), pick(F.lit(1).cast("long"), "n_spans", F.lit(0).cast("long")),
        pick(F.lit(hashlib.sha256(b"").hexdigest()), "kept_sha256", F.col("sha")))
