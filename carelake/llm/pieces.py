"""SentencePiece encoding with merge dropout, and decoding back to the same text."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import compress
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.shared import documents, map_arrow

MODEL = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a blank in the vocabulary
SPLIT = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
DROPOUT = 0.1
PLACE_BITS = 32  # of a merge candidate's number; the rank of its piece stands above them
PLACE = (1 << PLACE_BITS) - 1
NEVER = 1 << 62  # the number of a pair that does not merge
MIX = 0x9E3779B97F4A7C15
FULL = (1 << 64) - 1
TOGETHER = 4096  # words that are segmented side by side
SHORT = 32  # characters up to which they are
REMEMBERED = 1_600_000  # words that a Python worker keeps at a time


def model_path(path: str | None = None) -> str:
    """The vocabulary file: ``path``, or the known file in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


class Vocabulary:
    """Pieces of a byte-pair SentencePiece model with their ranks, and the bytes that each id stands for."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)}
        self.ids = {model.id_to_piece(i): i for i in every if i not in special}
        ranked = sorted(self.ids, key=lambda p: (-model.get_score(self.ids[p]), self.ids[p]))
        self.rank = {p: r << PLACE_BITS for r, p in enumerate(ranked, 1)}
        self.size = [0, *map(len, ranked)]
        self.made = np.array([0, *(self.ids[p] for p in ranked)])
        self.absent = len(every)  # stands for a part that is not there, or a character that the vocabulary lacks
        self.letter = np.full(0x110000, self.absent)
        for p, i in self.ids.items():
            if len(p) == 1:
                self.letter[ord(p)] = i
        pairs = {self.ids[p[:k]] * self.absent + self.ids[p[k:]]: self.rank[p]
                 for p in ranked for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids}
        self.pairs = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self.merges = np.array([*(pairs[k] for k in sorted(pairs)), NEVER])
        self.data = [b"" if i in special else model.id_to_piece(i).replace(SPACE, " ").encode() for i in every]
        for b, i in enumerate(self.byte_ids):
            self.data[i] = bytes([b])

    def __reduce__(self):
        return _restored, (self.__dict__,)


def _restored(state: dict) -> Vocabulary:
    self = Vocabulary.__new__(Vocabulary)
    self.__dict__.update(state)
    return self


def mixed(number: int | np.ndarray) -> int | np.ndarray:
    """64 evenly spread bits for each 64-bit number."""
    if isinstance(number, int):
        number = (number ^ number >> 32) * MIX & FULL
        number = (number ^ number >> 29) * MIX & FULL
        return number ^ number >> 32
    number = (number ^ number >> np.uint64(32)) * np.uint64(MIX)
    number = (number ^ number >> np.uint64(29)) * np.uint64(MIX)
    return number ^ number >> np.uint64(32)


def dropped(keys: np.ndarray, step: int, bar: int) -> np.ndarray:
    """Whether the merge that comes up at ``step`` is dropped, for words with these keys."""
    return mixed(keys + np.uint64(step * MIX & FULL)) >> np.uint64(32) < np.uint64(bar)


def segment(word: str, vocab: Vocabulary, key: int, dropout: float) -> list[int]:
    """Ids of one word: the best-ranked neighbouring pair merges first, unless the draw of its step drops the merge.

    Candidates wait in an agenda, each as one number: the rank of the piece it makes, then the place it starts at. A
    candidate is out of date when the two parts at its place no longer add up to its piece. The others are counted as
    steps, and a step's candidate is dropped when the hash of ``key`` and step falls below ``dropout``. Characters that the vocabulary lacks become their UTF-8 bytes.
    """
    n = len(word)
    rank, size = vocab.rank.get, vocab.size
    parts: list[str | None] = [*word, None]
    left, right = list(range(-1, n)), list(range(1, n + 2))
    agenda = [r + i for i, r in enumerate(map(rank, map(add, word, word[1:]))) if r]
    heapify(agenda)
    bar, at = int(dropout * (1 << 32)), key

    while agenda:
        candidate = heappop(agenda)
        i = candidate & PLACE
        j = right[i]
        a, b = parts[i], parts[j] if j < n else None
        if a is None or b is None or len(a) + len(b) != size[candidate >> PLACE_BITS]:
            continue
        draw, at = at, at + MIX & FULL
        if bar and mixed(draw) >> 32 < bar:
            continue
        parts[i] = a = a + b
        parts[j] = None
        right[i] = k = right[j]
        if k < n:
            left[k] = i
            if r := rank(a + parts[k]):
                heappush(agenda, r + i)
        h = left[i]
        if h >= 0 and (r := rank(parts[h] + a)):
            heappush(agenda, r + h)
    out, ids = [], vocab.ids
    for p in filter(None, parts):
        if p in ids:
            out.append(ids[p])
        else:
            out += [vocab.byte_ids[b] for b in p.encode()]
    return out


def segment_all(words: list[str], vocab: Vocabulary, key: int | np.ndarray, dropout: float) -> list[bytes]:
    """The ids that :func:`segment` gives for each of some short words, found side by side, with one key or one for each.

    Every word has a row with its parts and its agenda; each step takes the best candidate of every row that has one.
    Words with characters that the vocabulary lacks go to :func:`segment`.
    """
    n, width = len(words), max(map(len, words)) + 1  # the last column is the neighbour of both ends
    codes = np.array(words, f"U{width}").view(np.uint32).reshape(n, width)
    outside = np.arange(width) >= np.fromiter(map(len, words), np.int64, n)[:, None]
    part = np.where(outside, vocab.absent, vocab.letter[codes])
    unknown = np.flatnonzero(((part == vocab.absent) & ~outside).any(axis=1))
    bar, keys = int(dropout * (1 << 32)), np.broadcast_to(np.asarray(key, np.uint64), n)

    def candidates(a: np.ndarray, b: np.ndarray, place: np.ndarray) -> np.ndarray:
        pair = a * vocab.absent + b
        at = np.searchsorted(vocab.pairs, pair)
        found = (vocab.pairs[at] == pair) & (a < vocab.absent) & (b < vocab.absent)
        return np.where(found, vocab.merges[at] + place, NEVER)

    columns = np.arange(width)
    agenda = np.full((n, width), NEVER)
    agenda[:, :-1] = candidates(part[:, :-1], part[:, 1:], columns[:-1])
    left = np.tile((columns - 1) % width, n)
    right = np.tile((columns + 1) % width, n)
    flat, waiting = part.reshape(-1), agenda.reshape(-1)
    rows, step = np.arange(n), 0
    while len(rows):
        i = agenda[rows].argmin(axis=1)
        row = rows * width
        best = waiting[row + i]
        going = best < NEVER
        rows, row, i, best = rows[going], row[going], i[going], best[going]
        here = row + i
        if bar:
            lost = dropped(keys[rows], step, bar)
            waiting[here[lost]] = NEVER
            row, i, best, here = row[~lost], i[~lost], best[~lost], here[~lost]
        step += 1
        gone = row + right[here]
        after = right[gone]
        before = left[here]
        made = vocab.made[best >> PLACE_BITS]
        flat[here], flat[gone], waiting[gone] = made, vocab.absent, NEVER
        right[here] = after
        left[row + after] = i
        waiting[here] = candidates(made, flat[row + after], i)
        waiting[row + before] = candidates(flat[row + before], made, before)
    kept = part != vocab.absent
    data = part[kept].astype(np.int32).tobytes()
    ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
    out = [data[x:y] for x, y in zip([0, *ends], ends)]
    for w in unknown.tolist():
        out[w] = np.array(segment(words[w], vocab, int(keys[w]), dropout), np.int32).tobytes()
    return out


class Memory(dict):
    """Segmentations without a dropped merge of the words seen so far; forgets them all when it is full."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab

    def learn(self, words: set[str]) -> None:
        """Segments the short ones of ``words`` that are not known yet."""
        if len(self) >= REMEMBERED:
            self.clear()
        new = sorted((w for w in words if w not in self and len(w) <= SHORT), key=len)
        for at in range(0, len(new), TOGETHER):
            part = new[at:at + TOGETHER]
            self.update(zip(part, segment_all(part, self.vocab, 0, 0)))

    def __missing__(self, word: str) -> bytes:
        return np.array(segment(word, self.vocab, 0, 0), np.int32).tobytes()


class Encoder:
    """Encodes texts. Merges are dropped anew at each place of a word, by the seed, the text, its name and the place."""

    def __init__(self, vocab: Vocabulary, seed: int = 0, dropout: float = DROPOUT):
        self.seed, self.vocab, self.dropout = seed, vocab, dropout
        self.memory = Memory(vocab)
        self.literal = np.array([vocab.byte_ids[b] for b in SPACE.encode()], np.int32).tobytes()

    def words(self, text: str) -> list[str]:
        """The words of a text, each with the blanks before it; an empty one stands for the blank's sign itself."""
        out = []
        for n, part in enumerate(text.split(SPACE)):
            if n:
                out.append("")
            part = part if n else " " + part
            if "  " in part:
                out += SPLIT.findall(part.replace(" ", SPACE))
            else:
                out += filter(None, part.replace(" ", " " + SPACE).replace("\n", " \n ").split(" "))
        return out

    def keys(self, texts: list[str], names: list[str], counts: list[int]) -> np.ndarray:
        """A key for every word of the texts."""
        first = [xxhash.xxh64_intdigest(name, xxhash.xxh64_intdigest(t, self.seed)) for t, name in zip(texts, names)]
        place = np.arange(sum(counts)) - np.repeat(np.cumsum([0, *counts])[:-1], counts)
        return mixed(np.repeat(np.array(first, np.uint64), counts) + place.astype(np.uint64) * np.uint64(MIX))

    def with_drops(self, keys: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Whether a merge may be dropped in each word; a word has fewer merges than characters."""
        out, bar = np.zeros(len(keys), bool), int(self.dropout * (1 << 32))
        left = np.flatnonzero(lengths > 1) if bar else np.empty(0, np.int64)
        step = 0
        while len(left):
            lost = dropped(keys[left], step, bar)
            out[left[lost]] = True
            step += 1
            left = left[~lost & (lengths[left] > step + 1)]
        return out

    def encode_all(self, texts: list[str], names: list[str] | None = None) -> list[np.ndarray]:
        """The ids of every text. Equal texts with different ``names`` have their own draws."""
        split = [self.words(t) if t else [] for t in texts]
        counts = [len(w) for w in split]
        words = [w for part in split for w in part]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        keys = self.keys(texts, names or [""] * len(texts), counts)
        drops = self.with_drops(keys, lengths)
        self.memory.learn(set(compress(words, ~drops)))
        self.memory[""] = self.literal
        ids = [b"" if d else self.memory[w] for w, d in zip(words, drops.tolist())]
        anew = np.flatnonzero(drops)
        anew = anew[np.argsort(lengths[anew], kind="stable")]
        short = int(np.searchsorted(lengths[anew], SHORT, "right"))
        for at in range(0, short, TOGETHER):
            part = anew[at:min(at + TOGETHER, short)]
            chosen = part.tolist()
            for i, found in zip(chosen, segment_all([words[i] for i in chosen], self.vocab, keys[part], self.dropout)):
                ids[i] = found
        for i in anew[short:].tolist():
            ids[i] = np.array(segment(words[i], self.vocab, int(keys[i]), self.dropout), np.int32).tobytes()
        ends = np.cumsum([0, *counts]).tolist()
        return [np.frombuffer(b"".join(ids[x:y]), np.int32) for x, y in zip(ends, ends[1:])]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]


def decode(ids: np.ndarray, vocab: Vocabulary) -> str:
    """The text that ``ids`` were encoded from; the blank that encoding puts first is taken off."""
    return b"".join(map(vocab.data.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def encode(docs: DataFrame, path: str | None = None, seed: int = 0, dropout: float = DROPOUT,
           number: str | None = None) -> DataFrame:
    """``doc_id, n_pieces, pieces, lossless`` of every document.

    ``pieces`` are vocabulary ids; ``lossless`` says that they were decoded back to exactly the same text. With
    ``dropout`` 0 the ids are those of the model's own encoder. Runs with the same seed agree; another seed gives
    other segmentations. Documents draw by ``doc_id`` and, if one is named, by the column ``number``, so that repeated
    documents vary; without it, repeated rows get the same pieces. An empty text has no pieces, a null text null ones,
    and both count as lossless. Texts of any length are encoded whole, other columns are not read, and an empty table
    gives an empty result.
    """
    vocab = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_path(path)))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocab.value, seed, dropout)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = part.column(1).to_pylist()
                names = [f"{i}/{c}" for i, c in zip(part.column(0).to_pylist(), part.column(2).to_pylist())]
                ids = encoder.encode_all([t or "" for t in texts], names)
                same = [not t or decode(i, vocab.value) == t for t, i in zip(texts, ids)]
                ends = np.cumsum([0, *map(len, ids)])
                starts = pa.array(ends, pa.int32(), mask=np.array([t is None for t in texts] + [False]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(ends), pa.int64()),
                     pa.ListArray.from_arrays(starts, np.concatenate(ids)), pa.array(same)],
                    ["doc_id", "n_pieces", "pieces", "lossless"])

    copy = F.col(number) if number else F.lit(1)
    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text", copy.alias("nth")), work,
                     "doc_id long, n_pieces long, pieces array<int>, lossless boolean")


def decoded(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, text`` from the ``pieces`` of :func:`encode`."""
    vocab = encoded.sparkSession.sparkContext.broadcast(Vocabulary(model_path(path)))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if i is None else decode(np.array(i, np.int32), vocab.value) for i in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return map_arrow(encoded.select("doc_id", "pieces"), work, "doc_id long, text string")


def run_encode(spark: SparkSession, root: str) -> DataFrame:
    return encode(documents(spark, root))
