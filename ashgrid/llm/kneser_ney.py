"""Language-model scores of documents: an interpolated modified Kneser-Ney bigram model.

Spark counts words and word pairs of the training texts.  The counts are kept
as sorted arrays in the shared folder, cut into parts of bounded size, and the
scoring workers map them into memory, so a model larger than a worker costs
only the pages that are read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashgrid.llm.arrays import COUNTS, dealt, gathered, map_array, save_array, summed
from ashgrid.llm.corpus import packed, stored, text_of
from ashgrid.session import new_output_dir
from ashgrid.sources.tables import read_table

#: Bytes of training text per part of the model; one task merges the counts of one part.
BYTES_PER_PART = 24_000_000
#: Words whose numbers a worker remembers.
REMEMBERED_WORDS = 250_000
_BYTES_AT_ONCE = 4_000_000
#: Stands for the end of a text; no word holds a blank.
_END = b" "
_CONTEXT = np.dtype([("total", "<f8"), ("once", "<u4"), ("twice", "<u4"), ("more", "<u4")])


def words_of(text: bytes) -> list[bytes]:
    """Tokens of a text: its words in lower case (A-Z only), then the end."""
    words = text.lower().split()
    words.append(_END)
    return words


def _texts(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    """The texts of a batch in groups of a few megabytes."""
    group, size = [], 0
    for t in batch.column(0):
        group.append(t.as_buffer().to_pybytes())
        size += len(group[-1])
        if size >= _BYTES_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def _discounts(times: list[int]) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and more, from how many keys were seen 1, 2, 3 and 4 times."""
    if min(times) <= 0:
        return np.array([0, 0.5, 0.75, 0.9])
    y = times[0] / (times[0] + 2 * times[1])
    return np.array([0] + [np.clip(k - (k + 1) * y * times[k] / times[k - 1], 0.05, k) for k in (1, 2, 3)])


@dataclass
class KneserNey:
    """The model's folder and its totals; the counts stay in the folder."""

    folder: str
    hash_bounds: np.ndarray
    offsets: np.ndarray
    id_bounds: np.ndarray
    train_tokens: int
    pair_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    word_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    pair_types: int = 0
    free: float = 0.0
    _open: dict = field(default_factory=dict)
    _known: dict = field(default_factory=dict)

    @property
    def size(self) -> int:
        """Distinct tokens of the training texts.  Number ``size`` is the start of a text, ``size + 1`` any unknown word."""
        return int(self.offsets[-1])

    def part(self, name: str, dtype) -> np.ndarray:
        if name not in self._open:
            self._open[name] = map_array(self.folder, name, dtype)
        return self._open[name]

    def __getstate__(self):
        return self.__dict__ | {"_open": {}, "_known": {}}

    def find(self, words: list[bytes]) -> np.ndarray:
        """Numbers of the words, looking up each new one once."""
        from xxhash import xxh64_intdigest

        new = list(set(words).difference(self._known))
        if new:
            if len(self._known) + len(new) > REMEMBERED_WORDS:
                self._known.clear()
                new = list(set(words))
            keys = np.array([xxh64_intdigest(w) for w in new], "<u8")
            order = np.argsort(keys)
            ids, keys = np.full(len(new), self.size + 1), keys[order]
            for p, lo, hi in self._cuts(keys, self.hash_bounds):
                there = self.part(f"words-{p}", "<u8")
                if len(there):
                    at = np.minimum(np.searchsorted(there, keys[lo:hi]), len(there) - 1)
                    ids[order[lo:hi]] = np.where(there[at] == keys[lo:hi], at + self.offsets[p], self.size + 1)
            self._known.update(zip(new, ids.tolist()))
        return np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))

    @staticmethod
    def _cuts(keys: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int]]:
        cuts = np.searchsorted(keys, bounds)
        return [(p, cuts[p], cuts[p + 1]) for p in range(len(bounds) - 1) if cuts[p] < cuts[p + 1]]

    def _by_number(self, ids: np.ndarray, name: str, dtype, bounds: np.ndarray) -> np.ndarray:
        """Values of an array kept by number; numbers past its end read zero."""
        some, back = np.unique(ids, return_inverse=True)
        out = np.zeros(len(some), dtype)
        for p, lo, hi in self._cuts(some, bounds):
            there = self.part(f"{name}-{p}", dtype)
            at = some[lo:hi] - int(bounds[p])
            inside = at < len(there)
            out[lo:hi][inside] = there[at[inside]]
        return out[back]

    def pairs(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of all tokens, of the token before each, and where every text starts."""
        words = [words_of(t) for t in texts]
        starts = np.cumsum([0] + [len(w) for w in words])[:-1]
        now = self.find([w for text in words for w in text])
        before = np.r_[0, now[:-1]]
        before[starts] = self.size
        return now, before, starts

    def score(self, texts: list[bytes]) -> list[np.ndarray]:
        """Per text: tokens, known tokens, log10 probability by words alone and by the model."""
        now, before, starts = self.pairs(texts)
        ends = self.offsets.astype(np.uint64)
        seen = self._by_number(now, "counts", "<i8", ends)
        base = np.log10((seen + 0.5) / (self.train_tokens + 0.5 * (self.size + 1)))
        follows = self._by_number(now, "follows", "<i8", self.id_bounds)
        word = (follows - self.word_discounts[np.minimum(follows, 3)]) / max(self.pair_types, 1) + self.free / (self.size + 1)

        keys, back = np.unique((before.astype(np.uint64) << np.uint64(32)) | now.astype(np.uint64), return_inverse=True)
        count = np.zeros(len(keys), np.int64)
        for p, lo, hi in self._cuts(keys, self.id_bounds << np.uint64(32)):
            there = self.part(f"pairs-{p}", "<u8")
            if len(there):
                at = np.minimum(np.searchsorted(there, keys[lo:hi]), len(there) - 1)
                count[lo:hi] = np.where(there[at] == keys[lo:hi], self.part(f"pair_counts-{p}", "<u4")[at], 0)
        count = count[back]
        context = self._by_number(before, "contexts", _CONTEXT, self.id_bounds)
        total = context["total"]
        d = self.pair_discounts
        free = d[1] * context["once"] + d[2] * context["twice"] + d[3] * context["more"]
        model = np.where(total > 0, (count - d[np.minimum(count, 3)] + free * word) / np.maximum(total, 1), word)
        return [np.add.reduceat(x, starts) for x in (np.ones(len(now), np.int64), (seen > 0).astype(np.int64), base, np.log10(model))]


def fit(texts: DataFrame, bytes_per_part: int = BYTES_PER_PART) -> KneserNey:
    """Count a model over all rows of ``texts`` (one column ``text``, null counts as empty)."""
    spark = texts.sparkSession
    texts = texts.select(text_of().alias("text"))
    folder = new_output_dir(spark, "kneser-ney")
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    n = int(size // bytes_per_part) + 1
    hash_bounds = np.array([min((i << 64) // n, 2**64 - 1) for i in range(n + 1)], np.uint64)

    def count_words(batches):
        from xxhash import xxh64_intdigest

        for batch in batches:
            seen = Counter()
            for group in _texts(batch):
                for t in group:
                    seen.update(words_of(t))
            keys = np.fromiter(map(xxh64_intdigest, seen), np.uint64, len(seen))
            yield dealt(*summed(keys, np.fromiter(seen.values(), np.int64, len(seen))), hash_bounds)

    def keep_words(table):
        part, keys, counts = gathered(table)
        save_array(folder, f"words-{part}", keys)
        save_array(folder, f"counts-{part}", counts)
        return pa.table({"part": [part], "size": [len(keys)], "tokens": [int(counts.sum())]})

    found = texts.mapInArrow(count_words, COUNTS).groupBy("part").applyInArrow(
        keep_words, "part long, size long, tokens long").collect()
    sizes = np.zeros(n, np.int64)
    for r in found:
        sizes[r["part"]] = r["size"]
    for p in set(range(n)) - {r["part"] for r in found}:
        save_array(folder, f"words-{p}", np.empty(0, "<u8"))
        save_array(folder, f"counts-{p}", np.empty(0, "<i8"))
    offsets = np.r_[0, np.cumsum(sizes)]
    total = int(offsets[-1]) + 2
    id_bounds = np.array([i * total // n for i in range(n + 1)], np.uint64)
    model = KneserNey(folder, hash_bounds, offsets, id_bounds, sum(r["tokens"] for r in found))
    shared = spark.sparkContext.broadcast(model)

    def count_pairs(batches):
        for batch in batches:
            found = []
            for group in _texts(batch):
                now, before, _ = shared.value.pairs(group)
                found.append(np.unique((before.astype(np.uint64) << np.uint64(32)) | now.astype(np.uint64), return_counts=True))
            if found:
                yield dealt(*summed(*(np.concatenate(x) for x in zip(*found))), id_bounds << np.uint64(32))

    def times(counts: np.ndarray) -> list[int]:
        return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()

    def keep_pairs(table):
        part, keys, counts = gathered(table)
        save_array(folder, f"pairs-{part}", keys)
        save_array(folder, f"pair_counts-{part}", np.minimum(counts, 2**32 - 1).astype("<u4"))
        first = int(id_bounds[part])
        at = (keys >> np.uint64(32)).astype(np.int64) - first
        contexts = np.zeros(int(id_bounds[part + 1]) - first, _CONTEXT)
        width = len(contexts)
        contexts["total"] = np.bincount(at, counts, width)
        for name, which in (("once", counts == 1), ("twice", counts == 2), ("more", counts > 2)):
            contexts[name] = np.bincount(at[which], minlength=width)
        save_array(folder, f"contexts-{part}", contexts)
        follows = dealt(*np.unique(keys & np.uint64(2**32 - 1), return_counts=True), id_bounds)
        return pa.Table.from_batches([follows]).append_column("times", pa.array([times(counts)] + [None] * (len(follows) - 1), pa.list_(pa.int64())))

    pairs = stored(texts.mapInArrow(count_pairs, COUNTS).groupBy("part").applyInArrow(
        keep_pairs, f"{COUNTS}, times array<long>"), "kneser-ney-follows")

    def keep_follows(table):
        part, keys, counts = gathered(table)
        first = int(id_bounds[part])
        follows = np.zeros(int(id_bounds[part + 1]) - first, "<i8")
        follows[keys.astype(np.int64) - first] = counts
        save_array(folder, f"follows-{part}", follows)
        return pa.table({"part": [part], "times": [times(counts)], "more": [int((counts > 2).sum())], "pairs": [int(counts.sum())]})

    follows = pairs.select("part", "keys", "counts").groupBy("part").applyInArrow(
        keep_follows, "part long, times array<long>, more long, pairs long").collect()
    pair_times = pairs.where("times is not null").agg(*[F.sum(F.col("times")[i]) for i in range(4)]).first()
    model.pair_discounts = _discounts([t or 0 for t in pair_times])
    word_times = [sum(r["times"][i] for r in follows) for i in range(4)]
    model.word_discounts = d = _discounts(word_times)
    model.pair_types = sum(r["pairs"] for r in follows)
    used = d[1] * word_times[0] + d[2] * word_times[1] + d[3] * sum(r["more"] for r in follows)
    model.free = float(used / model.pair_types) if model.pair_types else 1.0
    for name, dtype in (("pairs", "<u8"), ("pair_counts", "<u4"), ("contexts", _CONTEXT), ("follows", "<i8")):
        there = {r["part"] for r in follows} if name == "follows" else _parts_with(folder, name, n)
        for p in set(range(n)) - there:
            save_array(folder, f"{name}-{p}", np.empty(0, dtype))
    return model


def _parts_with(folder: str, name: str, n: int) -> set[int]:
    """Parts for which a task has written the array."""
    from pyarrow.fs import FileType

    from ashgrid.llm.arrays import open_folder

    files, root = open_folder(folder)
    found = files.get_file_info([f"{root}/{name}-{p}" for p in range(n)])
    return {p for p, f in enumerate(found) if f.type != FileType.NotFound}


def scored(docs: DataFrame, model: KneserNey) -> DataFrame:
    """Add a struct ``lm`` (n_tokens, n_known, base_score, score) to every document.

    ``score`` is the model's log10 probability of the whole text and its end,
    ``base_score`` that of its words drawn singly.  A null or empty text is its end
    alone; unknown words share the probability that discounting sets free.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ("n_tokens", "n_known", "base_score", "score")

    @F.arrow_udf("struct<n_tokens: long, n_known: long, base_score: double, score: double>")
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(group) for group in _texts(pa.record_batch([texts], ["text"]))]
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, t) for t in ("i8", "i8", "f8", "f8")]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(names))

    return packed(docs, score(text_of()).alias("lm")).select("row.*", "lm")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document, learned from all but a held-out fifth of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    model = fit(docs.where(~held_out))
    return scored(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lm.n_tokens", "lm.n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "lm.base_score", "lm.score")
