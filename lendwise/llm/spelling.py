"""Group spelling variants: words one edit apart, and the form each stands for.

Similar words share grams, runs of a few characters. Grams that many words have
say little, so a dictionary of frequent grams decides how long the gram at each
place of a word must be: it grows until it is rare. One edit touches only the
grams that cover its place; the most that any place has is the word's bound.
Ordered from rare to frequent, one of the first ``bound + 1`` grams of a word is
therefore untouched in each word one edit away, and among the first ones there
too. Only these are listed. An untouched gram keeps its distance from the start
of the word or from its end, which divides the lists further. Words that meet in
a list are compared exactly.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.tables import stored

LETTERS = r"A-Za-zÀ-ÿ"
# Characters of a gram. With marks at both ends, a word of MIN_LENGTH letters has
# one gram more than the LONGEST that an edit can touch.
SHORTEST, LONGEST, MIN_LENGTH = 3, 6, 7
# Words that may share a gram before it grows, and frequent grams remembered (a
# shorter dictionary makes longer lists, not other results).
FREQUENT, REMEMBERED = 50, 400_000


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in a column ``text``: word, n. Words are the
    longest runs of letters, of MIN_LENGTH or more, with A to Z in lower case."""
    run = F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{MIN_LENGTH},}}"), F.lit(0))).alias("run")
    word = F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("word")
    return texts.select(run).groupBy(word).agg(F.count("*").alias("n"))


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams that more than FREQUENT words have, with their number of words;
    REMEMBERED of them at most."""
    marked = words.select(F.concat(F.lit("^"), "word", F.lit("$")).alias("w"))
    size = F.explode(F.sequence(F.lit(SHORTEST), F.least(F.lit(LONGEST), F.length("w")))).alias("size")
    grams = marked.select("w", size).selectExpr("explode(transform(sequence(1, length(w) - size + 1), p -> substring(w, p, size))) AS gram")
    counted = grams.groupBy("gram").count().where(F.col("count") > FREQUENT)
    return {gram: n for gram, n in counted.orderBy(F.desc("count"), "gram").limit(REMEMBERED).collect()}


def listed_grams(word: str, frequent: dict[str, int]) -> list[tuple[str, int, int]]:
    """The grams by which a word is found: (gram, distance from the start,
    distance from the end), rarest first."""
    marked = f"^{word}$"
    length = len(marked)
    covered = [0] * (length + 1)
    grams = []
    for at in range(length - SHORTEST + 1):
        end = at + SHORTEST
        while end < length and end - at < LONGEST and marked[at:end] in frequent:
            end += 1
        gram = marked[at:end]
        grams.append((frequent.get(gram, 0), gram, at))
        covered[at] += 1
        covered[end] -= 1
    most = now = 0
    for change in covered:
        now += change
        most = max(most, now)
    grams.sort()
    return [(gram, at, length - at) for _, gram, at in grams[: most + 1]]


def _keys(frequent: Broadcast):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = frequent.value
        for batch in batches:
            rows, found = [], []
            for i, word in enumerate(batch.column("word").to_pylist()):
                for gram, start, end in listed_grams(word, grams):
                    rows += (i, i)
                    found += (f"{gram}{start}", f"{end}{gram}")
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("word").take(rows), batch.column("n").take(rows), pa.array(found, pa.string())], ["word", "n", "gram"])

    return keys


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced
    character: a, b, a_n, b_n, with a < b."""
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))
    keys = words.mapInArrow(_keys(frequent), "word string, n long, gram string").select("word", "n", F.xxhash64("gram").alias("key"))
    keys = stored(keys, "grams")
    left = keys.selectExpr("key", "word AS a", "n AS a_n", "length(word) AS a_length")
    right = keys.selectExpr("key", "word AS b", "n AS b_n", "length(word) AS b_length")
    close = F.expr("a < b AND abs(a_length - b_length) <= 1 AND levenshtein(a, b, 1) = 1")
    return left.join(right, "key").where(close).select("a", "b", "a_n", "b_n").distinct()


def spelling_variants(texts: DataFrame, least: int = 2, ratio: int = 10) -> DataFrame:
    """Find the form that each word of the texts stands for.

    ``texts`` has text; other columns are ignored, null texts have no words.
    Words occur ``least`` times or more. A word's form is the most frequent
    word one edit away (among equals the first in code-point order), if it is
    at least ``ratio`` times as frequent. Returns word, form (null if none),
    root (the last form reached from form to form, the word itself if none),
    n, n_near (words one edit away) and form_n."""
    words = stored(word_counts(texts).where(F.col("n") >= least), "words")
    pairs = stored(near_words(words), "near-words")
    both = pairs.selectExpr("a AS word", "b AS near", "b_n AS near_n").unionByName(pairs.selectExpr("b AS word", "a AS near", "a_n AS near_n"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.expr(f"if(-best.n >= {ratio} * n, best.near, null)").alias("form"), F.expr(f"if(-best.n >= {ratio} * n, -best.n, null)").alias("form_n")
    )
    found = stored(found, "forms")
    # Each step to a form multiplies n by the ratio, so paths are short; each
    # join doubles the steps taken.
    most = words.agg(F.max("n")).first()[0] or least
    roots = found.where("form IS NOT NULL").selectExpr("word", "form AS root")
    for _ in range(math.ceil(math.log2(max(1, math.log(max(most / least, 1), ratio)))) + 1):
        further = roots.selectExpr("word AS root", "root AS last")
        roots = roots.join(further, "root", "left").selectExpr("word", "coalesce(last, root) AS root")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
