"""Best-fit packing of tokenized documents into training sequences.

Each partition packs its own documents and emits the sequences that are full or
nearly so. The others become items themselves: partitions are merged step by
step, and their underfull sequences are packed again.
"""

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.common import pinned

#: Most words whose ids a Python worker keeps; it holds them as long as it lives, at some 200 bytes each.
CACHE = 500_000
MARKS = ".,;:!?%&*#$|"
BAR = "|"
#: What the word cache can't split: control characters that only Python takes for white space, and special tokens.
WHOLE = re.compile(r"[\x1c-\x1f]|<\|")
MEMBERS = ("doc_id", "piece", "start", "length", "ids_crc32")
BINS = ("fill int, members array<struct<doc_id: long, piece: int, start: long, length: long, ids_crc32: long, offset: long>>")


class WordEncoder:
    """Token ids of whole texts as little-endian bytes, with the ids of words kept.

    For tokenizers that ignore case, drop white space and cut runs of letters
    from what follows them: there, a text's ids are those of its parts in a row.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.words: dict[str, bytes] = {}

    @classmethod
    @lru_cache(maxsize=1)
    def shared(cls, tokenizer_json: str) -> "WordEncoder":
        """One encoder for all tasks that a Python worker runs."""
        return cls(tokenizer_json)

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Keeps the ids of words. They are encoded in one go, with a bar between them that is a token of its own."""
        odd = [w for w in words if BAR in w]
        self.words.update(zip(odd, self._ids(odd)))
        plain = [w for w in words if BAR not in w]
        bar, joined = self._ids([BAR, f" {BAR} ".join([*plain, ""])])
        ends = np.flatnonzero(np.frombuffer(joined, "<u4") == np.frombuffer(bar, "<u4")[0]) * 4
        starts = np.append(0, ends[:-1] + 4)
        self.words.update(zip(plain, (joined[a:b] for a, b in zip(starts.tolist(), ends.tolist()))))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            if WHOLE.search(text):
                yield self._ids([text])[0]
                continue
            words = (text if "Σ" in text else text.lower()).split()
            known = self.words
            new = {w: w.rstrip(MARKS) for w in set(words) if w not in known}
            new = {w: stem if stem.isalpha() else w for w, stem in new.items()}
            parts = list({x for w, stem in new.items() for x in (stem, w[len(stem):]) if x and x not in known})
            self._learn(parts)
            known.update({w: known[stem] + known[w[len(stem):]] for w, stem in new.items() if len(stem) < len(w)})
            yield b"".join(map(known.__getitem__, words))
            if len(known) > CACHE:  # Common words turn up early; most later ones never come again.
                self.words = dict(islice(known.items(), CACHE // 2))


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Indexes of the items in each bin: largest items first, each into the fullest bin that still takes it.

    Bit r of ``rooms`` tells whether a bin with r tokens of room is open.
    """
    bins: list[list[int]] = []
    open_bins: dict[int, list[int]] = {}
    rooms = 0
    for i in np.argsort(-np.asarray(sizes, np.int64), kind="stable").tolist():
        size = sizes[i]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
            bins[at].append(i)
        else:
            room, at = capacity, len(bins)
            bins.append([i])
        if room > size:
            if not open_bins.setdefault(room - size, []):
                rooms |= 1 << (room - size)
            open_bins[room - size].append(at)
    return bins


def _join(items: list[list[dict]], capacity: int) -> pd.DataFrame:
    """Packs items (lists of members) and sets each member's offset in its new bin."""
    sizes = [x[-1]["offset"] + x[-1]["length"] for x in items]
    rows = []
    for chosen in best_fit(sizes, capacity):
        members, fill = [], 0
        for i in chosen:
            members += [x | {"offset": x["offset"] + fill} for x in items[i]]
            fill += sizes[i]
        rows.append((fill, members))
    return pd.DataFrame(rows, columns=["fill", "members"])


def default_tokenizer() -> str:
    """Path of the tokenizer that ``TOKENIZER_DIR`` provides."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, slack: int = 4,
                   merged: int = 8, items_per_task: int = 100_000) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) with their place: sequence_id and offset.

    A document's tokens end with ``end_id``. Only a document longer than
    ``capacity`` is cut, into full pieces and a rest. A null or empty text is
    its end token alone; repeated rows are packed as often as they occur; no
    documents give no pieces. ``tokenizer_path`` is read on the driver and sent
    along. A sequence with at most ``slack`` tokens of room is final; rounds go
    on until one task holds the rest or merging saves under one in a hundred.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def pack_texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, items = WordEncoder.shared(tokenizer_json), []
        for frame in frames:
            for doc_id, ids in zip(frame["doc_id"].astype(object), encoder.encode([x or "" for x in frame["text"]])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    items.append([{"doc_id": None if pd.isna(doc_id) else int(doc_id), "piece": piece, "start": at // 4,
                                   "length": len(part) // 4, "ids_crc32": zlib.crc32(part), "offset": 0}])
            while len(items) > items_per_task:
                yield _join(items[:items_per_task], capacity)
                items = items[items_per_task:]
        yield _join(items, capacity)

    def pack_again(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = [x for frame in frames for x in frame["members"].map(list)]
        yield _join(items, capacity)

    bins = pinned(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(pack_texts, BINS))
    tasks = bins.rdd.getNumPartitions()
    final = [bins.where(F.col("fill") >= capacity - slack)]
    rest = bins.where(F.col("fill") < capacity - slack)
    left = rest.count()
    while left > 1:
        tasks = max(-(-tasks // merged), -(-left // items_per_task))
        bins = pinned(rest.repartition(tasks).mapInPandas(pack_again, BINS))
        final.append(bins.where(F.col("fill") >= capacity - slack))
        rest = bins.where(F.col("fill") < capacity - slack)
        before, left = left, rest.count()
        if tasks == 1 or left > 0.99 * before:
            break
    whole = rest
    for part in final:
        whole = whole.unionByName(part)
    return (whole.withColumn("sequence_id", F.monotonically_increasing_id())
            .select("sequence_id", F.explode("members").alias("m"))
            .select(*[f"m.{x}" for x in MEMBERS], "sequence_id", "m.offset"))
