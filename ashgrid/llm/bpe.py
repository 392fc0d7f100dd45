"""Byte-pair encoding and decoding of whole texts as streaming transducers.

A merge list fixes how far to the right of a token the text can still change
it.  Encoding therefore emits every token as soon as that many symbols have
been read behind it and keeps only the symbols after it, so a run of letters of
any length needs constant memory.
"""

from __future__ import annotations

import codecs
import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashgrid.llm.corpus import packed, text_of
from ashgrid.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
#: Words whose tokens each worker remembers; the memory starts anew when it is full.
REMEMBERED_WORDS = 600_000
_CHARS_AT_ONCE = 1 << 20
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")
#: The pattern that byte-level vocabularies split by where their file names none.
_BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def sufficient_lookahead(merges: Iterable[tuple[str, str]], suffix: str = "") -> int:
    """Symbols behind a token after which no further text can change it.

    A merge of ``a`` and ``b`` depends on ``b`` being there, and on nothing to the
    right taking ``b``, or a part at its right edge, by an earlier merge first.
    Chains of ever earlier merges are finite, and one pass in merge order finds
    the longest.
    """
    size: dict[str, int] = {}
    taking: dict[str, int] = {}  # by left part: reach of the merges so far
    edge: dict[str, int] = {}  # by token: the same for parts at its right edge, while they stood free
    length = lambda t: size.get(t) or len(t) - (len(suffix) if suffix and t.endswith(suffix) and len(t) > len(suffix) else 0)
    most = 0
    for a, b in merges:
        size[a + b] = length(a) + length(b)
        free = max(edge.get(b, 0), taking.get(b, 0))
        edge[a + b] = free
        taking[a] = max(taking.get(a, 0), length(b) + free)
        most = max(most, taking[a])
    return most


class Remembered(dict):
    """Results of a function of short strings.

    When it is full, results not asked for since it was last full are forgotten.
    """

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find, self.before = find, {}

    def __missing__(self, text: str) -> bytes:
        found = self.before.get(text)
        if found is None:
            found = self.find(text)
        if len(text) <= 64:
            if len(self) >= REMEMBERED_WORDS // 2:
                self.before = dict(self)
                self.clear()
            self[text] = found
        return found


class BytePairCodec:
    """Encoder and decoder of a tokenizer file with a byte-level BPE vocabulary."""

    def __init__(self, definition: dict):
        model = definition["model"]
        if model["type"] != "BPE":
            raise ValueError(f"not a BPE vocabulary: {model['type']}")
        self.ids: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ", 1)) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        number = self.ids.__getitem__
        self.ranks = {number(a) << 32 | number(b): i for i, (a, b) in enumerate(merges)}
        self.results = [number(a + b) for a, b in merges]
        self.lookahead = sufficient_lookahead(merges, self.suffix)
        self.special = {t["content"]: t["id"] for t in definition.get("added_tokens") or ()}
        steps = lambda part, inner: [] if not part else part[inner] if part["type"] == "Sequence" else [part]
        kinds = {s["type"] for s in steps(definition.get("normalizer"), "normalizers")}
        if unknown := kinds - {"NFC", "Replace", "Lowercase"}:
            raise ValueError(f"normalizers not supported: {sorted(unknown)}")
        self.compose, self.lower = "NFC" in kinds, "Lowercase" in kinds
        splits = [s["pattern"]["Regex"] for s in steps(definition.get("pre_tokenizer"), "pretokenizers") if s["type"] == "Split"]
        self.pattern = splits[0] if splits else _BYTE_LEVEL_SPLIT
        self.bytewise = (definition.get("decoder") or {}).get("type") == "ByteLevel"

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        with open(path, encoding="utf-8") as f:
            return cls(json.load(f))

    def merged(self, ids: list[int]) -> list[int]:
        """Tokens of a short run of symbols: merge the earliest listed pair until none is left."""
        rank, results, last = self.ranks.get, self.results, len(self.results)
        at = [rank(a << 32 | b, last) for a, b in zip(ids, ids[1:])]
        while at and (best := min(at)) < last:
            i = at.index(best)
            ids[i] = new = results[best]
            del ids[i + 1], at[i]
            if i < len(at):
                at[i] = rank(new << 32 | ids[i + 1], last)
            if i:
                at[i - 1] = rank(ids[i - 1] << 32 | new, last)
        return ids

    def tokens(self, symbols: Iterable[int]) -> Iterator[int]:
        """Stream tokens of a run of symbols, each as soon as the lookahead behind it has been read."""
        held: list[int] = []
        block = 4 * self.lookahead + 16
        for symbol in symbols:
            held.append(symbol)
            if len(held) < block:
                continue
            done = 0
            for token in self.merged(held[:]):
                if done + self._sizes[token] > len(held) - self.lookahead:
                    break
                yield token
                done += self._sizes[token]
            held = held[done:]
        yield from self.merged(held)

    @cached_property
    def _sizes(self) -> dict[int, int]:
        """Symbols of each token."""
        end = len(self.suffix)
        return {i: len(t) - (end if end and t.endswith(self.suffix) and len(t) > end else 0) for t, i in self.ids.items()}

    @cached_property
    def _symbols(self) -> list[str]:
        return byte_symbols()

    @cached_property
    def _bytes(self) -> tuple[list[int], list[int]]:
        """Ids of all bytes inside a word and at its end."""
        return [self.ids[c] for c in self._symbols], [self.ids[c + self.suffix] for c in self._symbols]

    def encode_word(self, word: str) -> bytes:
        """Ids of one word, packed as little-endian unsigned 32-bit integers."""
        inside, end = self._bytes
        data = word.encode()
        symbols = [inside[b] for b in data]
        symbols[-1] = end[data[-1]]
        return array("I", self.merged(symbols) if len(symbols) <= self.lookahead else self.tokens(symbols)).tobytes()

    @cached_property
    def _words(self) -> Remembered:
        return Remembered(self.encode_word)

    @cached_property
    def _chunks(self) -> Remembered:
        """Runs without white space, each split into words once."""
        find, word = self._patterns[0].findall, self._words.__getitem__
        return Remembered(lambda chunk: b"".join(map(word, find(chunk))))

    @cached_property
    def _patterns(self):
        special = "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True))
        return regex.compile(self.pattern), regex.compile(r"\s"), regex.compile(f"({special})") if special else None

    def encode(self, text: str) -> bytes:
        """Packed ids of a text; strings of special tokens in it become those tokens."""
        words, space, special = self._patterns
        out = []
        for part in special.split(text) if special else [text]:
            if special and part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            at = 0
            while at < len(part):
                end = at + _CHARS_AT_ONCE
                if end < len(part):  # no word or composed character goes on behind white space
                    cut = space.search(part, end) if self.suffix else None
                    end = cut.end() if cut else len(part)
                piece = part[at:end]
                if self.compose:
                    piece = unicodedata.normalize("NFC", piece)
                if self.lower:  # letter by letter: a final sigma has no form of its own
                    piece = piece.replace("Σ", "σ").lower()
                # str.split also splits at four control characters that the pattern keeps.
                if self.suffix and not _SEPARATORS.search(piece):
                    out.append(b"".join(map(self._chunks.__getitem__, piece.split())))
                else:
                    out.append(b"".join(map(self._words.__getitem__, words.findall(piece))))
                at = end
        return b"".join(out)

    @cached_property
    def _written(self) -> list:
        """What each id decodes to: bytes for a byte-level decoder, else the token as written."""
        back = {s: b for b, s in enumerate(self._symbols)}
        table = dict.fromkeys(range(max([*self.ids.values(), *self.special.values()], default=-1) + 1), b"" if self.bytewise else "")
        for token, i in self.ids.items():
            table[i] = bytes(back[c] for c in token) if self.bytewise and all(c in back for c in token) else token.encode() if self.bytewise else token
        for token, i in self.special.items():
            table[i] = token.encode() if self.bytewise else token
        return list(table.values())

    def decode(self, ids: bytes) -> str:
        """Text of packed ids.

        With a byte-level decoder an incremental UTF-8 decoder turns the bytes of
        successive tokens into text, holding back characters that are not complete;
        a vocabulary without a decoder gives its tokens separated by blanks.
        """
        numbers, written = np.frombuffer(ids, "<u4"), self._written
        if not self.bytewise:
            return " ".join(map(written.__getitem__, numbers.tolist()))
        state, out = codecs.getincrementaldecoder("utf-8")("replace"), []
        for at in range(0, len(numbers), 65_536):
            out.append(state.decode(b"".join(map(written.__getitem__, numbers[at:at + 65_536].tolist()))))
        return "".join(out) + state.decode(b"", final=True)


def encoded(docs: DataFrame, codec: BytePairCodec, name: str = "ids") -> DataFrame:
    """Add ``name``: the ids of every whole text, packed as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids.  The codec (a few megabytes, the size of its
    vocabulary) goes to the workers once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array((shared.value.encode(t.as_py()) for t in texts), pa.binary())

    return packed(docs, encode(text_of()).alias("ids")).select("row.*", F.col("ids").alias(name))


def decoded(rows: DataFrame, codec: BytePairCodec, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add ``name``: the text of the packed ids in column ``ids`` (null: no ids, an empty text)."""
    shared = rows.sparkSession.sparkContext.broadcast(codec)

    @F.arrow_udf("string")
    def decode(packed_ids: pa.Array) -> pa.Array:
        return pa.array((shared.value.decode(i.as_py() or b"") for i in packed_ids), pa.string())

    return rows.select("*", decode(ids).alias(name))


def codec_from(folder: str | None = None, name: str = TOKENIZER_FILE) -> BytePairCodec:
    """The codec of a tokenizer file; the folder defaults to the one named by ``TOKENIZER_DIR``."""
    return BytePairCodec.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens and digests of ids and decoded text."""
    docs, codec = read_table(spark, tables_dir, "documents").select("doc_id", "text"), codec_from()
    rows = decoded(encoded(docs, codec).drop("text"), codec)
    return rows.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
