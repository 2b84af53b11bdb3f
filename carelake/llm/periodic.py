"""Periodic runs of words: stretches that repeat themselves at a fixed distance, and texts without the repeats."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.shared import map_arrow

SHORTEST, PERIODS = 24, 3  # a run has so many words at least, and holds its period so many times
BLOCK = 8  # words of a block at the finest scale
TOGETHER = 1 << 19  # words that are searched at once, about
CELLS = 1 << 22  # values that one transform holds

PRIME, GENERATOR = 998244353, 3  # 2**23 divides PRIME - 1, so every transform length up to that exists


def roots(size: int, base: int) -> np.ndarray:
    """The first ``size // 2`` powers of a root of unity of order ``size``."""
    step, out = pow(base, (PRIME - 1) // size, PRIME), np.ones(1, np.int64)
    while len(out) < size // 2:
        out = np.concatenate([out, out * pow(step, len(out), PRIME) % PRIME])
    return out


def correlation(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Cyclic sums of ``short[i] * long[d + i]`` modulo ``PRIME`` for every ``d``, row by row, without rounding."""
    size = long.shape[1]
    turned = np.zeros_like(long)
    turned[:, -np.arange(short.shape[1]) % size] = short
    power, rows = roots(size, GENERATOR), len(long)
    a = np.concatenate([turned, long])
    half = size // 2
    while half:
        pair = a.reshape(2 * rows, -1, 2, half)
        low, high = pair[:, :, 0], pair[:, :, 1]
        a = np.stack([(low + high) % PRIME, (low - high) * power[::size // 2 // half] % PRIME], axis=2)
        half //= 2
    a = a.reshape(2, rows, size)
    a = a[0] * a[1] % PRIME * pow(size, -1, PRIME) % PRIME
    power, half = roots(size, pow(GENERATOR, -1, PRIME)), 1
    while half < size:
        pair = a.reshape(rows, -1, 2, half)
        low, high = pair[:, :, 0], pair[:, :, 1] * power[::size // 2 // half] % PRIME
        a = np.stack([(low + high) % PRIME, (low - high) % PRIME], axis=2)
        half *= 2
    return a.reshape(rows, size)


def occurrences(x: np.ndarray, starts: np.ndarray, block: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """``start, distance`` of every block that occurs again ``least`` to ``least + block - 1`` words later.

    The sum of squared differences between a block and what stands at a distance is zero where they are equal. It is
    exact modulo a prime, so no occurrence is missed; a sum that is a multiple of the prime is found out later.
    """
    found = [(np.empty(0, np.int64),) * 2]
    for part in np.array_split(starts, max(1, len(starts) * block * 2 // CELLS)):
        if not len(part):
            continue
        short = x[part[:, None] + np.arange(block)]
        long = x[part[:, None] + least + np.arange(2 * block)]
        sums = np.cumsum(np.pad(long * long % PRIME, ((0, 0), (1, 0))), axis=1)
        squares = (short * short % PRIME).sum(1, keepdims=True) + sums[:, block:2 * block] - sums[:, :block]
        row, away = np.nonzero((squares - 2 * correlation(short, long)[:, :block]) % PRIME == 0)
        found.append((part[row], away + least))
    return tuple(np.concatenate(c) for c in zip(*found))


def stretch(x: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """First and last end of the words around ``at`` that equal those ``period`` further on."""
    end, size = at, 64
    while True:
        n = min(size, len(x) - period - end)
        differs = x[end:end + n] != x[end + period:end + period + n]
        if differs.any():
            end += int(differs.argmax())
            break
        end, size = end + n, size * 2
    start, size = at, 64
    while start:
        n = min(size, start)
        differs = x[start - n:start] != x[start - n + period:start + period]
        if differs.any():
            start -= int(differs[::-1].argmax())
            break
        start, size = start - n, size * 2
    return start, end + period


def smallest_period(x: np.ndarray, period: int) -> int:
    """The smallest period of a stretch that holds ``period`` at least twice: one of its divisors."""
    rest, prime = period, 2
    while rest > 1:
        if prime * prime > rest:
            prime = rest
        if rest % prime:
            prime += 1
            continue
        rest //= prime
        shorter = period // prime
        if np.array_equal(x[:-shorter], x[shorter:]):
            period = shorter
    return period


def find_runs(x: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run in the numbered words ``x``, none of which is longer than ``longest``.

    ``x`` ends in zeros that stand nowhere else, at least three times ``longest``. At every scale, the words are cut
    into blocks; a run whose period is one to two blocks long holds a whole block and its next occurrence. Blocks
    with a word that does not come again so soon need no transform, and neither do blocks deep inside a run
    of a finer scale, where only multiples of its period are left to find.
    """
    n = int(np.flatnonzero(x)[-1]) + 1 if x.any() else 0
    order = np.argsort(x[:n], kind="stable")
    again = np.full(n, 2 * len(x), np.int64)
    same = x[order[1:]] == x[order[:-1]]
    again[order[:-1][same]] = np.diff(order)[same]
    runs, inside, block = set(), np.zeros(n, np.int64), BLOCK
    gaps = again[:n - n % block].reshape(-1, block).max(1, initial=0)
    while len(gaps) and PERIODS * (block if block > BLOCK else 1) <= longest:
        starts = np.flatnonzero(gaps < 2 * block) * block
        starts = starts[inside[starts] < starts + 3 * block]
        hits = [occurrences(x, starts, block, block)]
        if block == BLOCK:
            hits.append(occurrences(x, starts, block, 1))
        at, away = (np.concatenate(c) for c in zip(*hits))
        done = (0, 0)
        for i in np.lexsort((at, away)):
            begin, period = int(at[i]), int(away[i])
            if (done[0] == period and begin + block + period <= done[1]) or x[begin] != x[begin + period]:
                continue
            start, end = stretch(x, begin, period)
            done = (period, end)
            if end - start >= max(SHORTEST, PERIODS * period):
                runs.add((start, end - start, smallest_period(x[start:end], period)))
        for start, length, period in runs:
            if period <= 2 * block:
                inside[start:start + length] = np.maximum(inside[start:start + length], start + length)
        gaps = gaps[:len(gaps) // 2 * 2].reshape(-1, 2).max(1)
        block *= 2
    return sorted(runs, key=lambda r: (r[0], r[2]))


def runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of every text, given as its words. All texts are searched as one, parted by numbers that never repeat."""
    number = defaultdict(count(len(texts) + 1).__next__)
    longest = max(map(len, texts), default=0)
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    x = np.zeros(begins[-1] + 3 * max(longest, 2 * BLOCK), np.int64)
    for i, words in enumerate(texts):
        x[begins[i]:begins[i] + len(words)] = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        x[begins[i] + len(words)] = i + 1
    out = [[] for _ in texts]
    if longest >= SHORTEST:
        for start, length, period in find_runs(x, longest):
            i = int(np.searchsorted(begins, start, "right")) - 1
            out[i].append((start - int(begins[i]), length, period))
    return out


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, without those that a run only repeats."""
    if not runs:
        return b" ".join(words)
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return b" ".join(words[i] for i in np.flatnonzero(keep))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` of every document: its runs by start and period, and the text without repeats.

    A run is a stretch of words with smallest period ``period`` that holds it three times or more and has 24 words at
    least; no neighbouring word extends it. In ``collapsed``, each run keeps its first period only, unless another
    run drops that too; words are joined by single spaces. Words are told apart byte by byte.

    A null text counts as empty: no runs, and an empty ``collapsed``. Repeated rows each get their own result, other
    columns are not read, and an empty table gives an empty result. Texts are searched whole, whatever their length.
    """
    run = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            first, words, size = 0, [], 0
            for i, text in enumerate(texts):
                words.append((text.as_py() or b"").split())
                size += len(words[-1])
                if size < TOGETHER and i + 1 < len(texts):
                    continue
                runs = runs_of_texts(words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(words)),
                     pa.array([[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in runs], run),
                     pa.array([collapsed(w, r) for w, r in zip(words, runs)], pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"])
                first, words, size = i + 1, [], 0

    return map_arrow(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), work,
                     "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def strongest(runs: str) -> Column:
    """The run that holds its period most often, compared without rounding; then the first one with the smaller period."""
    return F.expr(f"""array_sort({runs}, (a, b) -> case
        when a.length * b.period > b.length * a.period then -1 when a.length * b.period < b.length * a.period then 1
        when a.start < b.start then -1 when a.start > b.start then 1
        when a.period < b.period then -1 when a.period > b.period then 1 else 0 end)""").getItem(0)


def report(docs: DataFrame) -> DataFrame:
    """One row per document with its number of runs, the strongest one, and digests of all runs and of the collapsed text.

    Digests are SHA-256 of the lines ``start,length,period`` and of the text. Without runs, the four columns of the
    strongest one are null.
    """
    found = periodic_runs(docs).withColumn("best", F.when(F.size("runs") > 0, strongest("runs")))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.expr("1000 * best.length div best.period")).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
