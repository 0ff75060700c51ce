"""Spelling variants: words one letter apart, found by partition-and-enumerate signatures.

A word is a set of counted letters. One edit changes at most two of them, and so touches
at most two of PARTS groups into which the alphabet is divided. With every choice of those
groups left open, one choice leaves both words with equal signatures. Two changed letters
mean a replacement, which keeps the length, so the open letters become blanks that stay in
place; one means an insertion or deletion, for which a single open group is removed.
Letters keep their order in a signature, so words that only share letters rarely meet.
Equal signatures are joined, and the edit distance decides.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.tables import WorkFolder

#: Groups of letters. More of them mean more signatures for each word and fewer pairs to verify.
PARTS = 6
_BIG = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def document_words(docs: DataFrame, shortest: int = 1) -> DataFrame:
    """doc_id and word for every run of Latin letters in the texts, A to Z as a to z.

    Runs are maximal and have at least `shortest` letters. A null text has none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"([A-Za-zÀ-ÿ]{{{shortest},}}+)"))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", _BIG, _BIG.lower()))


def _letter_groups(words: DataFrame) -> list[str]:
    """The alphabet in PARTS groups that occur about equally often. It has no more letters than Unicode."""
    letter = F.explode(F.array_distinct(F.split("word", ""))).alias("letter")
    counts = words.select(letter).where("letter <> ''").groupBy("letter").count().orderBy(F.desc("count"), "letter")
    groups, loads = [""] * PARTS, [0] * PARTS
    for letter, count in counts.collect():
        least = loads.index(min(loads))
        groups[least] += letter
        loads[least] += count
    return groups


def _signatures(groups: list[str]) -> Column:
    """All signatures of a word, as structs of key and longer (this word has the inserted letter)."""
    length = F.char_length("word")
    found = []
    for number, (a, b) in enumerate(combinations(groups, 2)):
        blank = F.translate("word", a + b, "\n" * len(a + b))
        found.append(F.struct(F.xxhash64(F.lit(number), blank).alias("key"), F.lit(None).cast("boolean").alias("longer")))
    for number, group in enumerate(groups):
        left = F.translate("word", group, "")
        for longer in (False, True):
            key = F.xxhash64(F.lit(-1 - number), left, length - int(longer))
            found.append(F.struct(key.alias("key"), F.lit(longer).alias("longer")))
    return F.array(*found)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of distinct words one inserted, deleted or replaced letter apart, each in both directions.

    words has word and n, each word once; the result has word, n, near and near_n.
    """
    signed = words.select("word", "n", F.explode(_signatures(_letter_groups(words))).alias("s")).select("word", "n", "s.*")
    # A word's many signatures do not show in the size that Spark expects, by which it would broadcast them.
    a, b = signed.alias("a"), signed.alias("b").hint("merge")
    roles = F.when(F.col("a.longer").isNull(), F.col("b.longer").isNull() & (F.col("a.word") < F.col("b.word"))).otherwise(
        ~F.col("a.longer") & F.col("b.longer")
    )
    pairs = (
        a.join(b, (F.col("a.key") == F.col("b.key")) & roles)
        .where(F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1)
        .select("a.word", "a.n", F.col("b.word").alias("near"), F.col("b.n").alias("near_n"))
        .distinct()
    )
    both = F.explode(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    ))
    return pairs.select(both.alias("pair")).select("pair.*")


def spelling_variants(words: DataFrame, work: WorkFolder, shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """For each word of a corpus: word, n, its near words n_near, form, form_n and root.

    words has one row for each occurrence. Counted are words of at least `shortest` letters
    and `least` occurrences. A word's form is its most frequent near word (ties: the first
    in code-point order) if that occurs at least `ratio` times as often, else null; root
    follows forms to the last one. Null words are passed over.
    """
    counted = words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    counted = work.keep(counted)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    nearest = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    likely = F.col("n") * ratio <= -F.col("best.less")
    found = work.keep(counted.join(nearest, "word", "left").select(
        "word", F.when(likely, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(likely, -F.col("best.less")).alias("form_n"),
    ))
    # Each step doubles how many forms a root has followed.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        roots = work.keep(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
