"""Grouping of spelling variants with pivotal grams.

Two words one edit apart share almost all of their bigrams, and the edit can't touch both of
two disjoint ones.  So each word has two disjoint rare bigrams, its pivots, chosen by dynamic
programming for the fewest words that hold them.  The pivots are looked up among the other
words' gram prefixes, their rarest bigrams, at the places that one edit allows; edit distance
confirms the candidates.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.tables import materialize, read_documents

MIN_LENGTH = 6
MIN_COUNT = 5
DOMINANCE = 5
SLIP_EVERY = 199
PIVOTS = 2
_WORD = re.compile(f"[A-Za-zÀ-ÿ]{{{MIN_LENGTH},}}")
_MEMORY = 200_000  # distinct words counted in a task before it hands them on


def _slip(word: bytes, hashed: int) -> str:
    """The word less the character that its hash picks."""
    text = word.decode()
    at = hashed % len(text)
    return text[:at] + text[at + 1 :]


def count_words(docs: DataFrame, slip_every: int | None = None, least: int = MIN_COUNT) -> DataFrame:
    """word and n, its occurrences in all texts, for words of six letters and ``least`` occurrences.

    Words are runs of letters up to U+00FF; A-Z count as a-z.  With ``slip_every``, one in so
    many pairs of document and word, by their hash, has lost a letter: such planted slips show
    how well variants are found.  Null texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def hand_on() -> pa.RecordBatch:
            out = pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})
            seen.clear()
            return out

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                prefix = crc32(f"{doc_id}:".encode())
                for word, n in Counter(m.group() for m in _WORD.finditer(text.as_py() or "")).items():
                    low = word.encode().lower()
                    hashed = crc32(low, prefix) if slip_every else 1
                    word = low.decode() if not slip_every or hashed % slip_every else _slip(low, hashed)
                    if len(word) >= MIN_LENGTH:
                        seen[word] += n
                if len(seen) > _MEMORY:
                    yield hand_on()
        yield hand_on()

    counts = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def pivots(places: list[int], costs: list[int], many: int = PIVOTS, size: int = 2) -> list[int]:
    """Indices of ``many`` grams that don't overlap and cost least in total.

    ``places`` are the grams' positions in rising order.  The table holds, for the first grams
    of the word, the best choice of each number of them.
    """
    best: list[list[tuple[int, list[int]] | None]] = [[(0, [])] + [None] * many]
    for i, (place, cost) in enumerate(zip(places, costs)):
        before = max((k + 1 for k in range(i) if places[k] + size <= place), default=0)
        row = list(best[i])
        for k in range(1, many + 1):
            rest = best[before][k - 1]
            if rest is not None and (row[k] is None or rest[0] + cost < row[k][0]):
                row[k] = (rest[0] + cost, [*rest[1], i])
        best.append(row)
    found = best[-1][many]
    return found[1] if found else []


def gram_entries(words: DataFrame, many: int = PIVOTS, size: int = 2) -> DataFrame:
    """Every word's prefix grams: word, n, ``letters``, gram, place, ``border`` (rank of its last one) and ``pivot``.

    ``letters`` has a bit for each letter of the word.  Grams are ranked from the rarest.  A
    prefix has one gram more than ``many - 1`` edits can touch, and all others of the same rank
    as its last.
    """
    length = F.char_length("word")
    grams = F.transform(F.sequence(F.lit(1), length - (size - 1)), lambda i: F.substring("word", i, F.lit(size)))
    # Grams of two letters out of at most 90: a few thousand rows.
    held = words.select(F.explode(F.array_distinct(grams)).alias("gram")).groupBy("gram").count().toPandas()
    held = held.sort_values(["count", "gram"])
    shared = words.sparkSession.sparkContext.broadcast({gram: (rank, count) for rank, (gram, count) in enumerate(zip(held["gram"], held["count"]))})

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            rows, out = [], []
            words = batch.column("word").to_pylist()
            letters = np.array([sum({1 << (ord(c) & 63) for c in word}) for word in words], np.uint64).view(np.int64)
            for row, word in enumerate(words):
                ranked = sorted((*known[word[i : i + size]], i) for i in range(len(word) - size + 1))
                border = ranked[min(size * (many - 1), len(ranked) - 1)][0]
                prefix = sorted((place, rank, count) for rank, count, place in ranked if rank <= border)
                chosen = pivots([p[0] for p in prefix], [p[2] for p in prefix], many, size)
                for i, (place, rank, _) in enumerate(prefix):
                    rows.append(row)
                    out.append((rank, place, border, i in chosen))
            columns = list(zip(*out)) or [[]] * 4
            kinds = [pa.int32(), pa.int32(), pa.int32(), pa.bool_()]
            taken = [column.take(pa.array(rows, pa.int32())) for column in (*batch.columns, pa.array(letters))]
            yield pa.RecordBatch.from_arrays([*taken, *map(pa.array, columns, kinds)], ["word", "n", "letters", "gram", "place", "border", "pivot"])

    return words.select("word", "n").mapInArrow(choose, "word string, n long, letters long, gram int, place int, border int, pivot boolean")


def near_words(words: DataFrame) -> DataFrame:
    """Both directions (word, n, other, other_n) of every pair of words exactly one edit apart.

    Of two words, the one whose prefix ends with the rarer gram looks its pivots up.  A gram
    keeps its place when a letter is replaced, and may move by one when one is added or lost.
    One edit changes at most two letters of the set that a word holds; candidates that differ in
    more need no comparison.
    """
    entries = materialize(gram_entries(words)).withColumn("length", F.char_length("word"))
    moves = [(0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1)]  # change of length and of place
    reached = F.explode(F.array(*[F.struct((F.col("length") + more).alias("length"), (F.col("place") + step).alias("place")) for more, step in moves]))
    asked = entries.filter("pivot").select("word", "n", "letters", "gram", "border", reached.alias("at"))
    asked = asked.select("word", "n", "letters", "gram", "border", "at.length", "at.place")
    listed = entries.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("letters").alias("other_letters"), "gram", F.col("border").alias("other_border"), "length", "place")
    alike = F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters"))) <= 2
    met = asked.join(listed, ["gram", "length", "place"]).filter(alike & (F.col("border") <= F.col("other_border")))
    pairs = met.filter(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n")
    turned = pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return pairs.unionByName(turned).distinct()


def group_variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """word, form, root, n, n_near and form_n of every row of ``words`` (distinct word, n).

    A word's form is its most frequent near word (of equal ones, the first in code-point
    order), if that is at least ``dominance`` times as frequent; root follows the forms to the
    last one.  Words without a form are their own root.
    """
    words = materialize(words)
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other"))).alias("best"))
    out = words.join(near, "word", "left").withColumn("best_n", -F.col("best.less"))
    has_form = F.col("best_n") >= dominance * F.col("n")
    out = materialize(out.select("word", F.when(has_form, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(has_form, F.col("best_n")).alias("form_n")))
    # Forms get more frequent at every step, so the chains are short; each round doubles the steps taken.
    steps = materialize(out.filter("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            break
    return out.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent words of all documents with their likely right spelling, slips planted among them."""
    return group_variants(count_words(read_documents(spark, data_dir), SLIP_EVERY))
