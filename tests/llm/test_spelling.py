"""Spelling variants against comparing every two words."""

import random
import re
from collections import Counter

from tatami.llm.spelling import group_spellings
from tests.llm.corpus import DOCUMENT_COLUMNS, documents


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(texts):
    lower = lambda word: re.sub("[A-Z]", lambda m: m[0].lower(), word)
    counts = Counter(lower(w) for t in texts.values() for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: sorted((v for v in counts if one_apart(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= 2 * counts[w] else None for w, v in near.items()}
    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_groups_equal_all_pairs(spark):
    rng, texts = random.Random(3), {}
    stems = ["".join(rng.choice("abcdeßéÉ×") for _ in range(rng.choice([4, 5, 6, 9]))) for _ in range(60)] + ["aaaaa", "aaaaaa", "aaaaaaa", "x" * 5000, "x" * 5001]
    for i in range(300):
        found = []
        for _ in range(30):
            word = stems[min(int(rng.expovariate(0.08)), len(stems) - 1)]
            if rng.random() < 0.4:
                k = rng.randrange(len(word))
                word = word[:k] + rng.choice(["", "a", "b", "ab", word[k] + "b"]) + word[k + 1:]
            found.append(rng.choice([word, word.upper() if word.isascii() else word]))
        texts[i] = rng.choice([" ", "-", "1", "_"]).join(found)
    texts |= {900: None, 901: "", 902: "12 %"}
    want = expected(texts)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_spellings(documents(spark, texts)).collect()}
    assert got == want and sum(x[0] is not None for x in want.values()) > 100 and any(x[0] != x[1] and x[0] for x in want.values())


def test_ties_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "bitter batter butter", 3)] * 3 + [(2, "butter bitter butter bitter butter bitter batter1", 4)], "doc_id long, text string, n long")
    got = {r.word: (r.form, r.root, r.n, r.n_near) for r in group_spellings(docs).collect()}
    assert got == {"bitter": (None, "bitter", 6, 2), "butter": (None, "butter", 6, 2), "batter": (None, "batter", 4, 2)}
    assert group_spellings(spark.createDataFrame([], DOCUMENT_COLUMNS)).count() == 0
