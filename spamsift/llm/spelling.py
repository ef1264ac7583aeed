"""Spelling variants: words one letter apart, grouped under their most frequent form.

Words hang in a trie by how often they hold the letters of each group, one
group a level.  Two words one letter apart differ by one letter too many, one
too few, or both, so a search may spend one of each on its way down.  The words
at the leaves it reaches are compared letter by letter.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.tables import checkpointed

#: Letters counted together, one group a level of the trie; a last level counts all others.
LETTER_GROUPS = ("e", "t", "n", "ax", "ry", "iz", "hq", "oj", "svk", "lcmu", "dfgpbw")
#: Code points a word must have, its occurrences, and how many times as frequent its form must be.
FEWEST_LETTERS, FEWEST_TIMES, FORM_RATIO = 6, 5, 5
#: Words that one trie holds, and distinct words a task counts before it passes them on.
TRIE_WORDS, COUNTED_WORDS = 100_000, 100_000
#: Upper-case A-Z become small, letters up to U+00FF stay, and all else becomes a blank.
SMALL_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """The runs of letters (A-Z, a-z, U+00C0 to U+00FF) of a text in Latin-1, A-Z lower-cased; null has none."""
    return (text or "").encode("latin-1", "replace").translate(SMALL_LETTERS).split()


def word_counts(docs: DataFrame, text: str = "text", letters: int = FEWEST_LETTERS, times: int = FEWEST_TIMES) -> DataFrame:
    """Words of at least ``letters`` code points found at least ``times`` times in all texts, as (word, n)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()

        def told() -> pd.DataFrame:
            long_enough = [(word.decode("latin-1"), n) for word, n in seen.items() if len(word) >= letters]
            return pd.DataFrame(long_enough, columns=["word", "n"])

        for batch in batches:
            for value in batch.iloc[:, 0]:
                seen.update(letter_runs(value))
                if len(seen) > COUNTED_WORDS:
                    yield told()
                    seen.clear()
        yield told()

    return (docs.select(text).mapInPandas(count, "word string, n long")
                .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= times))


def group_counts(word: str) -> tuple[int, ...]:
    """How many letters of each group a word has, and how many of no group."""
    found = [sum(map(word.count, group)) for group in LETTER_GROUPS]
    return (*found, len(word) - sum(found))


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced code point turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if a == b:
        return False
    first = 0
    for x, y in zip(a, b):
        if x != y:
            break
        first += 1
    return a[first + (len(a) == len(b)):] == b[first + 1:]


class Trie:
    """Words under the counts of their letter groups.

    A leaf files its words by their first and by their last letters: one edit
    leaves one of the two halves as it is, so only words sharing a half with the
    one looked for are compared.
    """

    def __init__(self):
        self.root: dict = {}
        self._reached: dict[tuple[int, ...], list[tuple[int, dict, dict]]] = {}

    def add(self, word: str, n: int) -> None:
        *path, last = group_counts(word)
        node = self.root
        for count in path:
            node = node.setdefault(count, {})
        half = len(word) // 2
        _, starts, ends = node.setdefault(last, (half, {}, {}))
        starts.setdefault(word[:half], []).append((word, n))
        ends.setdefault(word[len(word) - half:], []).append((word, n))

    def _leaves(self, counts: tuple[int, ...]) -> list[tuple[int, dict, dict]]:
        """The leaves within one letter too many and one too few, depth first."""
        found, ahead = [], [(self.root, 0, 1, 1)]
        while ahead:
            node, level, more, fewer = ahead.pop()
            if level == len(counts):
                found.append(node)
                continue
            count = counts[level]
            if count in node:
                ahead.append((node[count], level + 1, more, fewer))
            if more and count + 1 in node:
                ahead.append((node[count + 1], level + 1, 0, fewer))
            if fewer and count - 1 in node:
                ahead.append((node[count - 1], level + 1, more, 0))
        return found

    def near(self, word: str) -> Iterator[tuple[str, int]]:
        """The words one edit away from ``word``, each once, with their frequencies."""
        counts = group_counts(word)
        if counts not in self._reached:
            self._reached[counts] = self._leaves(counts)
        for half, starts, ends in self._reached[counts]:
            start = word[:half]
            if start in starts:
                for other in starts[start]:
                    if one_edit_apart(word, other[0]):
                        yield other
            if (end := word[len(word) - half:]) in ends:
                for other in ends[end]:
                    if other[0][:half] != start and one_edit_apart(word, other[0]):
                        yield other


def _searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Search each trie of a partition; a trie's own words come before the words to look for."""
    trie, place = Trie(), None
    for batch in batches:
        found = []
        for cell, part, asks, word, n in zip(batch["cell"], batch["part"], batch["asks"], batch["word"], batch["n"]):
            if (cell, part) != place:
                trie, place = Trie(), (cell, part)
            if not asks:
                trie.add(word, n)
            elif near := list(trie.near(word)):
                form, form_n = min(near, key=lambda other: (-other[1], other[0]))
                found.append((word, len(near), form, form_n))
        yield pd.DataFrame(found, columns=["word", "n_near", "form", "form_n"])


def _levels(words: int) -> int:
    """Upper levels of the trie that deal words to tasks: more for more words, so that each trie stays small."""
    return min(max(2, math.ceil(math.log(max(words, 1) / 10_000, 3))), len(LETTER_GROUPS))


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near words: their number ``n_near`` and the most frequent one, ``form`` with ``form_n``.

    ``words`` has one row per (word, n).  The upper levels of the trie are the
    cells by which Spark deals out the rest: a word belongs to one cell and is
    looked for in all cells that one edit can lead to.  A cell with too many
    words for one trie is dealt over several.  Only totals per word leave a
    task, never pairs.
    """
    total = words.count()
    levels = _levels(total)

    def held(group: str) -> Column:
        return F.length("word") - F.length(F.translate("word", group, ""))

    steps = [[0] * levels]
    for up in range(-1, levels):
        for down in range(-1, levels):
            if up != down:
                steps.append([(i == up) - (i == down) for i in range(levels)])
    steps_sql = "array(" + ", ".join("array(" + ", ".join(map(str, step)) + ")" for step in steps) + ")"
    placed = words.withColumn("counts", F.array(*[held(group) for group in LETTER_GROUPS[:levels]]))
    own = placed.withColumn("cell", F.array_join("counts", "."))
    tries = own.groupBy("cell").agg(F.ceil(F.count("*") / TRIE_WORDS).cast("int").alias("parts"))
    asked = (placed.withColumn("step", F.explode(F.expr(steps_sql)))
                   .withColumn("cell", F.array_join(F.zip_with("counts", "step", lambda a, b: a + b), "."))
                   .join(tries, "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    kept = own.join(tries, "cell").withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    columns = ["cell", "part", "asks", "word", "n"]
    dealt = kept.withColumn("asks", F.lit(False)).select(columns).unionByName(asked.withColumn("asks", F.lit(True)).select(columns))
    tasks = max(words.sparkSession.sparkContext.defaultParallelism, total // 1_000)
    found = (dealt.repartition(tasks, "cell", "part").sortWithinPartitions("cell", "part", "asks", "word")
                  .mapInPandas(_searched, "word string, n_near long, form string, form_n long"))
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form", "form_n")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", "best.form_n")


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Group the words of whole texts by spelling: (word, form, root, n, n_near, form_n), one row per word.

    A word's form is its most frequent near word (ties: the smallest in code-point
    order), where that is ``FORM_RATIO`` times as frequent as the word itself;
    the root is where following forms ends.  Null and empty texts have no words,
    repeated documents count each time, other columns of ``docs`` are not read,
    and a table without words gives no rows.
    """
    words = checkpointed(word_counts(docs, text))
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    found = checkpointed(near.select("word", F.when(is_form, F.col("form")).alias("form"), "n",
                                     F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                     F.when(is_form, F.col("form_n")).alias("form_n")))
    # Each step to a form multiplies the frequency, so the longest way to a root is short; every join doubles the steps.
    most = found.agg(F.max("n")).first()[0] or 1
    longest = math.floor(math.log(max(most / FEWEST_TIMES, 1), FORM_RATIO)) + 1
    ways = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest))):
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ways = ways.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return (found.join(ways, "word", "left")
                 .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
