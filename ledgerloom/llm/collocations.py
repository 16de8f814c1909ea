"""Phrases whose words occur together far more often than apart, by language.

A phrase of two or three neighbouring words is scored by how much of its parts' occurrences it
makes up: the square of its own count over the product of those of its two parts, in millionths,
for the cut at which that is lowest. Phrases that mostly stand inside a longer one are left out.
Punctuation and line breaks end a phrase. Words are compared with A-Z as a-z.

Counting is by direct address. A task ranks the symbols of a stretch of text by how often they
occur and sees each pair of neighbours as a cell of a table (rank, rank), cut into square tiles.
Tiles of frequent symbols hold many pairs and are counted in a dense array; the others are
sorted and counted as lists of cells. Pairs that are frequent in the whole corpus become symbols
themselves and are ranked and counted anew with the word that follows them.

Before pairs are counted, a sieve of fixed size (``SIEVE_BITS``) tells the tasks which words are
frequent, and before triples, which pairs are. It only saves work: what slips through is counted
and dropped in the end.

Rows: missing texts are empty; a missing language is ``und``. Repeated rows count each time.
Other columns are ignored. Words and pairs are known by 64-bit hashes until the final report.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm import textvec as tv
from ledgerloom.session import materialize

BREAK = tv.byte_set((0x0A, 0x0D)) | np.isin(np.arange(256), list(b".,;:!?"))
INK = ~(BREAK | tv.byte_set((0x20, 0x20), (0x09, 0x09)))
TILE = 256  # ranks to a side
SIEVE_BITS = 1 << 24
SHARES = 64


def _words(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbol of each word in its language, where each word starts, whether the next word belongs to the same piece)."""
    starts, at = tv.runs(INK[data], offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, np.zeros(0, bool)
    document = np.repeat(np.arange(len(rows)), np.diff(at))
    tongue = np.ascontiguousarray(rows.column("tongue").to_numpy()).view(np.uint64)[document]
    piece = np.cumsum(BREAK[data])[starts]
    together = np.append((piece[1:] == piece[:-1]) & (document[1:] == document[:-1]), False)
    return tv.mix(tv.hash_pieces(data, starts, INK) + tongue), starts, together


def ranked(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct symbols, most frequent first; rank of each symbol)."""
    distinct, which, counts = np.unique(symbols, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return distinct[order], rank[which]


def count_pairs(left: np.ndarray, right: np.ndarray, n_right: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(left rank, right rank, times) of all pairs that occur."""
    if not len(left):
        return left, right, left
    across = n_right // TILE + 1
    tile = left // TILE * across + right // TILE
    cell = left % TILE * TILE + right % TILE
    # Few tiles are dense: those of the most frequent ranks. They are found by their number of pairs.
    tiles, which, sizes = np.unique(tile, return_inverse=True, return_counts=True)
    dense = sizes * 8 > TILE * TILE
    out = []
    for number in np.flatnonzero(dense):
        times = np.bincount(cell[which == number], minlength=TILE * TILE)
        filled = np.flatnonzero(times)
        out.append((tiles[number] * TILE * TILE + filled, times[filled]))
    out.append(np.unique((tile * TILE * TILE + cell)[~dense[which]], return_counts=True))
    place, times = (np.concatenate(x) for x in zip(*out, strict=True))
    tile, cell = place // (TILE * TILE), place % (TILE * TILE)
    return tile // across * TILE + cell // TILE, tile % across * TILE + cell % TILE, times


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code: (lang, word, symbol, n) of a stretch of text."""
    for rows, data, offsets in tv.chunks(batches):
        symbols, starts, _ = _words(rows, data, offsets)
        if not len(symbols):
            continue
        distinct, first, counts = np.unique(symbols, return_index=True, return_counts=True)
        ends = tv.run_ends(INK[data], starts, offsets)
        text = (data + (((data >= 0x41) & (data <= 0x5A)).astype(np.uint8) << 5)).tobytes()
        words = [text[a:z].decode() for a, z in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        document = np.searchsorted(offsets, starts[first], side="right") - 1
        yield pa.RecordBatch.from_arrays([rows.column("lang").take(pa.array(document)), pa.array(words), pa.array(tv.as_long(distinct)), pa.array(counts)], ["lang", "word", "symbol", "n"])


def sieve(symbols: DataFrame) -> np.ndarray:
    """Bits of the symbols in a table of fixed size; the driver gets at most SIEVE_BITS / 64 numbers."""
    place = F.shiftright(F.col("symbol").bitwiseAND(F.lit(SIEVE_BITS - 1)), 6)
    bits = F.bit_or(F.expr("shiftleft(1L, cast(symbol & 63 AS int))"))
    words = symbols.groupBy(place.alias("at")).agg(bits.alias("bits")).toPandas()
    table = np.zeros(SIEVE_BITS // 64, "<i8")
    table[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return table.view(np.uint8)


def _passes(table: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    place = (symbols & np.uint64(SIEVE_BITS - 1)).astype(np.int64)
    return (table[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0


def _count_phrases(words: np.ndarray, pairs: np.ndarray | None = None):
    """Task code: (head, tail, symbol, n) of neighbouring words that may be frequent.

    With ``pairs``, the sieve of frequent pairs, the head is such a pair and the tail the next word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tv.chunks(batches):
            heads, _, together = _words(rows, data, offsets)
            if len(heads) < 3:
                heads, together = np.append(heads, np.zeros(3, np.uint64)), np.append(together, np.zeros(3, bool))
            known = _passes(words, heads)
            linked = together[:-1] & known[:-1] & known[1:]  # by the first word of a pair
            tails = heads[1:]
            if pairs is not None:
                heads = tv.mix(heads[:-1] * tv._ODD + heads[1:])
                linked &= _passes(pairs, heads)
                linked, tails = linked[:-1] & linked[1:], tails[1:]
            at = np.flatnonzero(linked)
            first, first_rank = ranked(heads[at])
            second, second_rank = ranked(tails[at])
            a, b, times = count_pairs(first_rank, second_rank, len(second))
            head, tail = first[a], second[b]
            columns = [pa.array(tv.as_long(c)) for c in (head, tail, tv.mix(head * tv._ODD + tail))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(times)], ["head", "tail", "symbol", "n"])

    return run


def score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * a * a / (left * right)), exact for counts below 10**15."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a).cast("decimal(30,0)"), left * right)


def scored_phrases(documents: DataFrame, least: int = 10) -> DataFrame:
    """(lang, phrase, size, a, l, r, n, score, inside) of every phrase that occurs ``least`` times.

    ``a`` is its count, ``l`` and ``r`` those of its parts at the lowest-scoring cut, ``n`` the words
    of the language. ``inside`` is the count of the most frequent longer phrase around it, or 0.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = documents.select(lang.alias("lang"), F.xxhash64(lang).alias("tongue"), "text")
    counts = texts.mapInArrow(_count_words, "lang string, word string, symbol long, n long")
    counts = materialize(counts.groupBy("lang", "word", "symbol").agg(F.sum("n").alias("n")), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    words = counts.where(F.col("n") >= least)
    known = sieve(words)

    def frequent(code) -> DataFrame:
        found = texts.mapInArrow(code, "head long, tail long, symbol long, n long")
        return found.groupBy("head", "tail", "symbol").agg(F.sum("n").alias("n")).where(F.col("n") >= least)

    first = words.select(F.col("symbol").alias("head"), "lang", F.col("word").alias("head_word"), F.col("n").alias("head_n"))
    second = words.select(F.col("symbol").alias("tail"), F.col("word").alias("tail_word"), F.col("n").alias("tail_n"))
    pairs = materialize(frequent(_count_phrases(known)).join(first, "head").join(second, "tail"), "frequent-pairs")
    triples = frequent(_count_phrases(known, sieve(pairs))).select(F.col("head").alias("start"), F.col("tail").alias("third"), F.col("n").alias("a"))
    ending = pairs.select(F.col("head").alias("middle"), F.col("tail").alias("third"), F.col("symbol").alias("end"), F.col("n").alias("end_n"), F.col("tail_word").alias("third_word"), F.col("tail_n").alias("third_n"))
    triples = triples.join(pairs.withColumnsRenamed({"symbol": "start", "tail": "middle"}), "start").join(ending, ["middle", "third"])
    triples = materialize(triples, "frequent-triples")
    around = triples.select(F.explode(F.array("start", "end")).alias("symbol"), "a").groupBy("symbol").agg(F.max("a").alias("inside"))

    two = pairs.join(around, "symbol", "left").select(
        "lang", F.concat_ws(" ", "head_word", "tail_word").alias("phrase"), F.lit(2).alias("size"), F.col("n").alias("a"),
        F.col("head_n").alias("l"), F.col("tail_n").alias("r"), score(F.col("n"), F.col("head_n"), F.col("tail_n")).alias("score"), F.coalesce("inside", F.lit(0)).alias("inside"),
    )
    early, late = score(F.col("a"), F.col("head_n"), F.col("end_n")), score(F.col("a"), F.col("n"), F.col("third_n"))
    three = triples.select(
        "lang", F.concat_ws(" ", "head_word", "tail_word", "third_word").alias("phrase"), F.lit(3).alias("size"), "a",
        F.when(late < early, F.col("n")).otherwise(F.col("head_n")).alias("l"), F.when(late < early, F.col("third_n")).otherwise(F.col("end_n")).alias("r"),
        F.least(early, late).alias("score"), F.lit(0).cast("long").alias("inside"),
    )
    return two.unionByName(three).join(totals.withColumnRenamed("total", "n"), "lang")


def collocations(documents: DataFrame, least: int = 10, most: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``most`` best phrases of each language.

    A phrase is left out if a longer one makes up half of its occurrences or more.
    """
    kept = scored_phrases(documents, least).where(2 * F.col("inside") < F.col("a"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each of several shares come first, so that no task sorts all phrases of a language.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))).orderBy(*order)
    kept = kept.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= most)
    best = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents of ``folder``."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
