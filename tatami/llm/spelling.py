"""Spelling variants: words one letter apart, each led back to its common form.

A word is taken as the multiset of its letters, that is, as a binary vector
with a bit for the first, second and further use of each letter. One letter put
in, taken out or replaced changes at most two bits. The alphabet is dealt into
parts, so two near words differ in at most two of them, and leaving out each
two parts in turn gives signatures of which they share at least one. A letter
put in or taken out changes only one bit, so for words of neighbouring lengths
it is enough to leave out single parts. Words with a signature in common are
joined and then compared letter by letter.
"""

from __future__ import annotations

from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 5
LEAST_COUNT = 3
EQUAL_PARTS, NEXT_PARTS = 6, 3      # parts of the alphabet for words of equal and of neighbouring lengths


def lower_ascii(word: str | Column) -> Column:
    """``word`` with A-Z in lower case; most words need no letter looked up."""
    word = F.col(word) if isinstance(word, str) else word
    return F.when(word == F.lower(word), word).otherwise(F.translate(word, ascii_uppercase, ascii_lowercase))


def word_counts(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) for words of enough letters and uses. Words are runs of Latin letters; only A-Z are lower-cased."""
    runs = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(f"[{LETTERS}]+"), F.lit(0))).alias("word"))
    words = runs.where(F.length("word") >= least_letters).select(lower_ascii("word").alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def alphabet_parts(words: DataFrame, parts: int) -> list[str]:
    """The letters of ``words`` in so many parts of about equal use: letters by use, dealt to and fro."""
    uses = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count()
    letters = [r.letter for r in uses.orderBy(F.desc("count"), "letter").collect()]
    order = [*range(parts), *reversed(range(parts))]
    return ["".join(c for k, c in enumerate(letters) if order[k % len(order)] == part) for part in range(parts)]


def signatures(words: DataFrame) -> Column:
    """Signatures of ``word``, as an array of hashes."""
    letters, size = F.array_join(F.array_sort(F.split("word", "")), ""), F.length("word")
    found = []
    for kind, parts, leave_out, shorter in (("equal", EQUAL_PARTS, 2, [0]), ("next", NEXT_PARTS, 1, [0, 1])):
        for out in combinations(alphabet_parts(words, parts), leave_out):
            rest = F.translate(letters, "".join(out), "")
            found += [F.xxhash64(F.lit(f"{kind} {''.join(out)}"), size - less, rest) for less in shorter]
    return F.array(*found)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for each two words that differ by one letter put in, taken out or replaced; both ways round."""
    entries = words.select("word", "n", F.explode(signatures(words)).alias("signature"))
    a, b = entries.alias("a"), entries.alias("b")
    close = (F.col("a.word") < F.col("b.word")) & (F.levenshtein("a.word", "b.word", 1) == 1)
    pairs = a.join(b, (F.col("a.signature") == F.col("b.signature")) & close).select(
        F.struct("a.word", "a.n").alias("x"), F.struct("b.word", "b.n").alias("y")).distinct()
    both = pairs.select(F.inline(F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y")))))
    return both.select("x.word", "x.n", F.col("y.word").alias("near"), F.col("y.n").alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the word that following forms ends at.

    Each round doubles the number of forms followed, and a form is used at
    least twice as often as its word, so a few rounds are enough.
    """
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        longer = links.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")).checkpoint()
        links = longer.drop("_moved")
        if longer.where("_moved").isEmpty():
            return links


def group_spellings(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of the corpus with enough letters and uses.

    ``n_near`` counts the words one letter apart. ``form`` is the one of them
    used most (of several, the first in code-point order), if it is used at
    least twice as often as the word, and else null. ``root`` is where following
    forms ends. Null and empty texts have no words; repeated rows count each.
    Other columns are ignored. An empty table gives no rows.
    """
    words = word_counts(docs, text_col, least_letters, least_count).checkpoint()
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    found = words.join(best, "word", "left")
    common = -F.col("best.order") >= 2 * F.col("n")
    found = found.select("word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                         F.when(common, -F.col("best.order")).alias("form_n")).checkpoint()
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
